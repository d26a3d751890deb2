"""Readers and writers: CSV drops, raw extracts, stored tables and databases."""
