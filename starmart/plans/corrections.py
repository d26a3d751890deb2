"""Corrections to previously loaded facts, such as late-arriving payments and reviews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.batch import Batch
from starmart.operators.constraints import ConstraintViolation
from starmart.operators.joins import sparse_join, spread_join
from starmart.plans import audit, lines, lookups
from starmart.plans.audit import LoadCounts, AuditEntry
from starmart.plans.warehouse import Warehouse
from starmart.schemas import FACT_ORDERS
from starmart.sources.extracts import Sources
from starmart.sources.scratch import freeing_intermediates, materialize

ORDER_METRIC_COLUMNS = (
    "payment_value",
    "payment_installments",
    "payment_type_key",
    "review_score",
)


@freeing_intermediates()
def restate_order_figures(warehouse: Warehouse, sources: Sources, batch: Batch) -> int:
    """Recompute each fact's order-level payment and review metrics from `sources` and return the updated row count.

    The sources must include all payments and reviews, not just the late ones. Each fact keeps its key, batch and
    dimension versions. A payment type that hasn't been loaded raises `ConstraintViolation` before anything is written.
    """
    metrics = lookups.with_payment_type_key(
        lines.aggregate_order_metrics(sources["payments"], sources["reviews"]),
        warehouse,
    )
    new_metrics = metrics.selectExpr(
        "order_id",
        "payment_type",
        *(f"{name} AS new_{name}" for name in ORDER_METRIC_COLUMNS),
    )
    joined = spread_join(
        warehouse.read_stored(FACT_ORDERS), new_metrics, "order_id", "left"
    )
    is_unknown_type = "payment_type IS NOT NULL AND new_payment_type_key IS NULL"
    changed_facts = joined.where(
        f"{any_column_differs(ORDER_METRIC_COLUMNS, 'new_')} OR {is_unknown_type}"
    )
    changes = materialize(
        changed_facts.select(
            FACT_ORDERS.key, "purchase_month", *new_metrics.columns[1:]
        )
    )
    if invalid_row := changes.where(is_unknown_type).first():
        raise ConstraintViolation(
            f"payment type {invalid_row.payment_type!r} is unknown; load its extract first"
        )
    num_updated = update_facts(warehouse, changes, ORDER_METRIC_COLUMNS)
    entry = AuditEntry(
        batch,
        FACT_ORDERS.name,
        LoadCounts(updated=num_updated),
        audit.MERGED,
        "late payments and reviews",
    )
    audit.append_entries(warehouse, [entry])
    return num_updated


def any_column_differs(columns: Sequence[str], prefix: str) -> str:
    """Build a null-safe SQL predicate that is true if any column differs from its prefixed counterpart."""
    return " OR ".join(f"NOT {name} <=> {prefix}{name}" for name in columns)


def update_facts(
    warehouse: Warehouse, changes: DataFrame, columns: Sequence[str]
) -> int:
    """Apply `changes` to order facts, rewriting only affected `purchase_month` partitions. Return the change count."""
    counts_by_month = dict(changes.groupBy("purchase_month").count().collect())
    if counts_by_month:
        facts = warehouse.read_stored(FACT_ORDERS).where(
            F.col("purchase_month").isin(*counts_by_month)
        )
        rebalanced = apply_fact_changes(facts, changes, columns).hint(
            "rebalance", "purchase_month"
        )
        warehouse.replace_partitions(
            FACT_ORDERS, rebalanced, counts_by_month, by="purchase_month"
        )
    return sum(counts_by_month.values())


def apply_fact_changes(
    facts: DataFrame, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return `facts` with each column set to ``new_<column>`` for rows whose `order_key` is in `changes`."""
    change = F.struct(*(F.col(f"new_{name}").alias(name) for name in columns))
    joined = sparse_join(
        facts,
        changes.select(FACT_ORDERS.key, change.alias("change")),
        FACT_ORDERS.key,
        "left",
    )
    update_exprs = {
        name: F.expr(f"IF(change IS NULL, {name}, change.{name})") for name in columns
    }
    return joined.withColumns(update_exprs).select(*facts.columns)
