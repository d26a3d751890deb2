"""Spark ETL, data quality checks and reporting for a marketplace star-schema warehouse."""

__version__ = "0.1.0"
