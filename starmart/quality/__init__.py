"""Data quality checks, profiling and reconciliation for sources and loads."""
