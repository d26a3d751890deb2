"""Audit log with one row per attempted table operation. A restarted load uses it to skip completed work."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.batch import Batch
from starmart.operators.keys import get_max_key
from starmart.plans.warehouse import Warehouse
from starmart.schemas import AUDIT_LOG
from starmart.sources.literals import create_literal_df

# Only `SUCCESS` marks a batch as loaded into a table. Quality checks log `PASSED`, and later corrections log `MERGED`.
SUCCESS = "success"
FAILED = "failed"
ROLLED_BACK = "rolled_back"
PASSED = "passed"
MERGED = "merged"

# Compact the log into a single folder once it has this many, to keep reads fast.
_MAX_FOLDERS = 30


class LoadCounts(NamedTuple):
    inserted: int = 0
    updated: int = 0
    skipped: int = 0


class AuditEntry(NamedTuple):
    batch: Batch
    table_name: str
    counts: LoadCounts = LoadCounts()
    status: str = SUCCESS
    notes: str = ""


def append_entries(warehouse: Warehouse, entries: Iterable[AuditEntry]) -> None:
    """Atomically append entries to the audit log, assigning the next log IDs."""
    entries = list(entries)
    if not entries:
        return
    table = warehouse.table(AUDIT_LOG)
    existing_df = table.read()
    numbered = enumerate(entries, start=get_max_key(existing_df, "log_id") + 1)
    values = [
        (n, e.batch.id, e.table_name, *e.counts, e.status, e.batch.loaded_at, e.notes)
        for n, e in numbered
    ]
    new_df = create_literal_df(warehouse.spark, values, table.columns)
    if len(table.live_folders()) < _MAX_FOLDERS:
        table.append(new_df.coalesce(1))
    else:
        table.replace(existing_df.union(new_df).hint("rebalance"))


def get_active_loads(warehouse: Warehouse) -> DataFrame:
    """Return the `batch_id`, `table_name` and `run_at` of each successful table load that hasn't been rolled back."""
    return (
        warehouse.read(AUDIT_LOG)
        .where(F.col("status").isin(SUCCESS, ROLLED_BACK))
        .groupBy("batch_id", "table_name")
        .agg(
            F.max_by(F.col("status") == SUCCESS, "log_id").alias("stands"),
            F.max("run_at").alias("run_at"),
        )
        .where("stands")
        .drop("stands")
    )


def get_latest_batch(warehouse: Warehouse) -> Batch | None:
    """Return the latest batch with an active load, or None if there is none."""
    run_at = get_active_loads(warehouse).agg(F.max("run_at")).collect()[0][0]
    return Batch(run_at) if run_at else None
