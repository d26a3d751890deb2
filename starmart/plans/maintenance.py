"""Warehouse maintenance: batch rollback, fact table compaction and storage cleanup."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starmart.batch import Batch
from starmart.plans import audit
from starmart.plans.audit import AuditEntry
from starmart.plans.summaries import roll_back_monthly_refresh
from starmart.plans.warehouse import Warehouse
from starmart.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PAYMENT_TYPE,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_ORDERS,
    FACT_RETURNS,
    REJECTED_CUSTOMERS,
    REJECTED_LINES,
    REJECTED_PRODUCTS,
    REJECTED_SELLERS,
    PENDING_ITEMS,
    Field,
    TableSpec,
)
from starmart.session import run_concurrently
from starmart.sources import own_writes
from starmart.sources.files import Folder
from starmart.sources.table import Table

# Tables that a batch inserts into. Child tables come before the tables they reference.
_ROLLBACK_ORDER = (
    (
        FACT_RETURNS,
        FACT_ORDERS,
        REJECTED_LINES,
        REJECTED_CUSTOMERS,
        REJECTED_PRODUCTS,
        REJECTED_SELLERS,
    ),
    (DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER, DIM_PAYMENT_TYPE, DIM_DATE),
)


class RewriteMismatchError(RuntimeError):
    """A rewritten table doesn't contain the same rows as the original."""


def roll_back(warehouse: Warehouse, batch: Batch | None = None) -> Batch | None:
    """Roll back and return the latest batch: delete the rows it added and reopen the SCD2 versions it closed.

    The rollback is logged first and facts are deleted before dimensions, so no fact is ever orphaned. If the job
    is interrupted, either pass the `batch` to finish the rollback, or load it again.
    """
    latest = audit.get_latest_batch(warehouse)
    batch = batch or latest
    if batch is None:
        return None
    if latest and latest.id > batch.id:
        raise ValueError(f"{batch.id} can't be undone while {latest.id} is loaded")
    if _has_streamed_dependants(warehouse, batch):
        raise ValueError(
            f"{batch.id} can't be undone while streamed facts refer to its rows"
        )

    # Items marked as settled are about to lose their facts, so the next load must rescan all extracts. Pending
    # items from earlier full loads are kept, since their input is no longer available.
    earlier_full_load_filter = (
        f"settled_through LIKE 'batch%' AND settled_through < '{batch.id}'"
    )
    warehouse.replace(
        PENDING_ITEMS, warehouse.read(PENDING_ITEMS).where(earlier_full_load_filter)
    )
    loads = (
        audit.get_active_loads(warehouse).where(F.col("batch_id") == batch.id).collect()
    )
    audit.append_entries(
        warehouse,
        (
            AuditEntry(batch, load.table_name, status=audit.ROLLED_BACK)
            for load in sorted(loads)
        ),
    )
    roll_back_monthly_refresh(warehouse, batch.id)
    for specs in _ROLLBACK_ORDER:
        run_concurrently(
            warehouse.spark,
            (partial(_remove_batch, warehouse, spec, batch) for spec in specs),
        )
    return batch


def _has_streamed_dependants(warehouse: Warehouse, batch: Batch) -> bool:
    """Return whether streamed facts reference the batch's rows.

    Streamed facts belong to no logged batch, so they may be newer than the latest one.
    """
    streamed = warehouse.read(FACT_ORDERS).where("etl_batch_id NOT LIKE 'batch%'")

    def references_batch(field: Field) -> bool:
        inserted = warehouse.read_stored(field.parent).where(
            F.col("etl_batch_id") == batch.id
        )
        return (
            not streamed.select(field.name)
            .distinct()
            .intersect(inserted.select(field.parent.key))
            .isEmpty()
        )

    return not streamed.isEmpty() and any(
        references_batch(field) for field in FACT_ORDERS.fields if field.parent
    )


def _remove_batch(warehouse: Warehouse, spec: TableSpec, batch: Batch) -> None:
    table = warehouse.table(spec)
    if table.exists():
        table.clear_partitions([batch.id])


def compact_facts(warehouse: Warehouse) -> None:
    """Rewrite the facts partitioned by purchase month, in evenly sized files sorted by status and purchase date.

    Readers see the old layout until the new one is written and verified to contain the same rows.
    """
    table = warehouse.table(FACT_ORDERS)
    facts = table.read()
    rebalanced = facts.hint("rebalance", "purchase_month").sortWithinPartitions(
        "purchase_month", "order_status", "order_purchase_date_key"
    )
    staged = table.draft(rebalanced, folders_by=["purchase_month"])
    before, after = run_concurrently(
        warehouse.spark,
        [lambda: _fingerprint(facts), lambda: _fingerprint(staged.rows)],
    )
    if before != after:
        raise RewriteMismatchError(
            f"the rewritten facts give {after}, the stored ones {before}"
        )
    staged.publish()


def _fingerprint(df: DataFrame) -> Row:
    """Return the row count and a checksum of all values that is independent of row order."""
    # xxhash64 skips nulls, so hash a null flag per column to distinguish the same value in different columns.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in df.columns)
    return df.selectExpr(
        "count(*) AS rows",
        f"sum(CAST(xxhash64({hash_inputs}) AS decimal(38,0))) AS checksum",
    ).first()


def list_superseded_folders(warehouse: Warehouse) -> list[str]:
    """List the warehouse folders that no new reader will open, for a retention job to delete."""
    return [
        folder
        for table in _discover_tables(warehouse).values()
        for folder in table.superseded()
    ]


class PurgeResult(NamedTuple):
    """Purge statistics for one table. `folders_left` counts obsolete folders kept because earlier runs wrote them."""

    folders_removed: int
    bytes_freed: int
    folders_left: int


def purge(warehouse: Warehouse) -> dict[str, PurgeResult]:
    """Delete the superseded copies and incomplete writes created by this run, and return statistics per table.

    The run is the enclosing `own_writes.tracking_writes` block. Table contents are unaffected, and the latest batch
    can still be rolled back, since a rollback reads only live data. Must not run concurrently with a write, or with
    a read of an older snapshot.
    """

    def purge_table(table: Table) -> PurgeResult:
        obsolete = sorted({*table.superseded(), *table.unfinished()})
        freed_sizes = [
            size
            for folder in obsolete
            if (size := own_writes.free(warehouse.spark, folder)) is not None
        ]
        return PurgeResult(
            len(freed_sizes), sum(freed_sizes), len(obsolete) - len(freed_sizes)
        )

    tables = _discover_tables(warehouse)
    return dict(
        zip(
            tables,
            run_concurrently(
                warehouse.spark, (partial(purge_table, t) for t in tables.values())
            ),
        )
    )


def _discover_tables(warehouse: Warehouse) -> dict[str, Table]:
    root = Folder(warehouse.spark, warehouse.root)
    names = {
        path.partition("/write=")[0]
        for depth in (2, 3)
        for path in root.find("*/" * depth + "write=*")
    }
    return {
        name.replace("/", "."): Table(warehouse.spark, f"{warehouse.root}/{name}")
        for name in sorted(names)
    }
