"""Structured Streaming versions of the batch loads. Each resumes from its checkpoint on restart."""
