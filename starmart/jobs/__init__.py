"""Jobs that run against a data directory.

Every job is a function of ``(spark, data_dir)`` that reads the directory's Parquet tables and returns its result.
Jobs that write tables take an optional output directory, which defaults to a new scratch directory.

Where a job has an exact expected result, ``sql/<job>.sql`` holds an equivalent DuckDB query, and the tests compare
the two outputs.
"""

from datetime import datetime

from starmart.batch import Batch

# Used when the caller does not specify a batch. The fixed timestamp keeps job results deterministic.
DEFAULT_BATCH = Batch(datetime(2025, 1, 15, 9, 0))
