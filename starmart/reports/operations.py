"""Operational reports for monitoring warehouse loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.audit import FAILED, SUCCESS
from starmart.schemas import LOAD_ORDER


def unfinished_batches(audit_log: DataFrame) -> DataFrame:
    """Find batches in which a table never loaded successfully. `resume_at` is the first such table in load order."""
    tables = F.lit([spec.name for spec in LOAD_ORDER])
    status = F.col("status")
    loaded_table = F.when(
        (status == SUCCESS) & F.array_contains(tables, F.col("table_name")),
        F.col("table_name"),
    )
    batches = audit_log.groupBy("batch_id").agg(
        F.collect_set(loaded_table).alias("done"),
        F.count_if(status == FAILED).alias("failed_attempts"),
        F.max("run_at").alias("last_run_at"),
    )
    return batches.where(F.size("done") < len(LOAD_ORDER)).select(
        "batch_id",
        F.size("done").alias("tables_done"),
        F.get(F.array_except(tables, "done"), 0).alias("resume_at"),
        "failed_attempts",
        "last_run_at",
    )
