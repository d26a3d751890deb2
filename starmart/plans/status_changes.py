"""Apply the feed of post-extraction order status changes to the stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.batch import Batch
from starmart.operators.joins import sparse_join, spread_join, union_all
from starmart.operators.keys import get_max_key, add_row_numbers
from starmart.plans import audit
from starmart.plans.audit import LoadCounts, AuditEntry
from starmart.plans.fact_loads import derive_returns
from starmart.plans.lookups import with_date_keys
from starmart.plans.summaries import restate_months
from starmart.plans.warehouse import Warehouse
from starmart.schemas import FACT_ORDERS, FACT_RETURNS, REJECTED_UPDATES
from starmart.session import run_concurrently
from starmart.sources.scratch import freeing_intermediates, materialize

COMPLETE_UPDATE_CONDITION = (
    "order_id IS NOT NULL AND order_status IS NOT NULL AND updated_at IS NOT NULL"
)

_IS_NEWER = "new_updated_at IS NOT NULL AND (updated_at IS NULL OR (new_updated_at, new_row_id) > (updated_at, update_row_id))"


@freeing_intermediates()
def merge_order_updates(warehouse: Warehouse, updates: DataFrame, batch: Batch) -> None:
    """Merge each order's latest status update into its stored facts, preserving their surrogate keys.

    An update is applied only if it is newer than the fact's last update, so feeds can be replayed or arrive out of
    order. Only the purchase months of changed facts are rewritten. Incomplete and unmatched updates are
    quarantined. The monthly summary is restated if it exists; returns are handled by `sync_returns`.
    """
    latest_updates = materialize(
        _get_latest_updates(warehouse, updates.where(COMPLETE_UPDATE_CONDITION))
    )
    facts = warehouse.read_stored(FACT_ORDERS)
    by_order_month = sparse_join(facts, latest_updates, "order_id").groupBy(
        "order_id", "purchase_month"
    )
    matches = materialize(by_order_month.agg(F.expr(f"count_if({_IS_NEWER}) AS facts")))
    updated_by_month = dict(
        matches.where("facts > 0").groupBy("purchase_month").sum("facts").collect()
    )

    def rewrite_facts() -> None:
        if updated_by_month:
            merged = _merge_updates(
                facts.where(F.col("purchase_month").isin(*updated_by_month)),
                latest_updates,
            )
            rebalanced = merged.select(*facts.columns).hint(
                "rebalance", "purchase_month"
            )
            warehouse.replace_partitions(
                FACT_ORDERS, rebalanced, updated_by_month, by="purchase_month"
            )

    def quarantine_updates() -> int:
        unmatched = spread_join(
            updates.where(COMPLETE_UPDATE_CONDITION),
            matches.select("order_id"),
            "order_id",
            "left_anti",
        )
        rejected_by_reason = {
            "unknown_order": unmatched,
            "incomplete": updates.where(f"NOT ({COMPLETE_UPDATE_CONDITION})"),
        }
        rejected = union_all(
            df.withColumn("reason", F.lit(reason))
            for reason, df in rejected_by_reason.items()
        )
        warehouse.replace_partitions(
            REJECTED_UPDATES, batch.stamp(rejected), [batch.id]
        )
        return (
            warehouse.read(REJECTED_UPDATES)
            .where(F.col("etl_batch_id") == batch.id)
            .count()
        )

    _, skipped = run_concurrently(warehouse.spark, [rewrite_facts, quarantine_updates])
    restate_months(warehouse, matches)
    counts = LoadCounts(updated=sum(updated_by_month.values()), skipped=skipped)
    audit.append_entries(
        warehouse,
        [
            AuditEntry(
                batch, FACT_ORDERS.name, counts, audit.MERGED, "order status changes"
            )
        ],
    )


def _get_latest_updates(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    change = F.expr(
        "struct(updated_at AS new_updated_at, row_id AS new_row_id, order_status AS new_status,"
        " CAST(order_delivered_customer_date AS date) AS new_delivered_date)"
    )
    latest_updates = (
        updates.groupBy("order_id")
        .agg(F.max(change).alias("change"))
        .select("order_id", "change.*")
    )
    return with_date_keys(latest_updates, warehouse, new_date_key="new_delivered_date")


def _merge_updates(facts: DataFrame, latest_updates: DataFrame) -> DataFrame:
    has_delivery_update = f"{_IS_NEWER} AND new_delivered_date IS NOT NULL"
    update_rules = {
        "order_status": (_IS_NEWER, "new_status"),
        "updated_at": (_IS_NEWER, "new_updated_at"),
        "update_row_id": (_IS_NEWER, "new_row_id"),
        "order_delivered_date_key": (has_delivery_update, "new_date_key"),
        "delivery_days": (
            has_delivery_update,
            "datediff(new_delivered_date, estimated_date)",
        ),
    }
    assignments = {
        name: F.expr(f"IF({condition}, {value}, {name})")
        for name, (condition, value) in update_rules.items()
    }
    return sparse_join(facts, latest_updates, "order_id", "left").withColumns(
        assignments
    )


@freeing_intermediates()
def sync_returns(warehouse: Warehouse, batch: Batch) -> None:
    """Synchronize the returns table with the current order facts, preserving existing return keys.

    A fact cancelled by the feed gets a return dated by that update, and a reinstated fact has its return deleted.
    Only the batch partitions whose returns changed are rewritten.
    """
    stored = warehouse.read_stored(FACT_RETURNS)
    expected = derive_returns(
        warehouse.read_stored(FACT_ORDERS), "CAST(updated_at AS date) AS cancel_date"
    )
    with_cancel_keys = with_date_keys(
        expected, warehouse, cancel_date_key="cancel_date"
    )
    returns = materialize(
        with_cancel_keys.join(
            stored.select("order_key", FACT_RETURNS.key), "order_key", "left"
        )
    )
    retained = returns.where("return_key IS NOT NULL")
    new_returns = returns.where("return_key IS NULL")
    inserts = add_row_numbers(
        new_returns, FACT_RETURNS.key, after=get_max_key(stored, FACT_RETURNS.key)
    )
    grouped = union_all([stored, returns]).groupBy(
        "etl_batch_id", "order_key", FACT_RETURNS.key, "cancel_date_key"
    )
    changed_batch_ids = [
        row[0]
        for row in grouped.count()
        .where("count = 1")
        .select("etl_batch_id")
        .distinct()
        .collect()
    ]
    if None in changed_batch_ids:
        # Returns imported from a database have no batch id, so overwrite the whole table.
        warehouse.replace(FACT_RETURNS, retained.union(inserts))
    elif changed_batch_ids:
        replacements = retained.union(inserts).where(
            F.col("etl_batch_id").isin(changed_batch_ids)
        )
        warehouse.replace_partitions(FACT_RETURNS, replacements, changed_batch_ids)
    stored_count, retained_count, inserted_count = run_concurrently(
        warehouse.spark, [stored.count, retained.count, inserts.count]
    )
    counts = LoadCounts(inserted=inserted_count, skipped=retained_count)
    notes = f"{stored_count - retained_count} returns withdrawn"
    audit.append_entries(
        warehouse, [AuditEntry(batch, FACT_RETURNS.name, counts, audit.MERGED, notes)]
    )


def latest_delivery() -> Column:
    """Return an aggregate that selects the latest update with a delivery time, as a struct with `delivered_at`."""
    change = "struct(updated_at, row_id, order_delivered_customer_date AS delivered_at)"
    return F.expr(
        f"max({change}) FILTER (WHERE order_delivered_customer_date IS NOT NULL)"
    )


def build_order_milestones(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each known order's purchase, first shipment, delivery and first cancellation times, with lags in days.

    The most recently reported delivery time in the feed overrides the latest delivery time in the extracts.
    """
    extract_milestones = orders.groupBy("order_id").agg(
        F.min("order_purchase_timestamp").alias("purchased_at"),
        F.max("order_delivered_customer_date").alias("delivered_at"),
    )
    feed_milestones = (
        updates.where(COMPLETE_UPDATE_CONDITION)
        .groupBy("order_id")
        .agg(
            F.expr(
                "min(updated_at) FILTER (WHERE order_status = 'shipped') AS shipped_at"
            ),
            F.expr(
                "min(updated_at) FILTER (WHERE order_status = 'canceled') AS canceled_at"
            ),
            latest_delivery().alias("delivery"),
        )
    )
    joined = extract_milestones.where("order_id IS NOT NULL").join(
        feed_milestones, "order_id", "left"
    )
    return joined.withColumn(
        "delivered_at", F.coalesce("delivery.delivered_at", "delivered_at")
    ).selectExpr(
        *("order_id", "purchased_at", "shipped_at", "delivered_at", "canceled_at"),
        "datediff(shipped_at, purchased_at) AS days_to_ship",
        "datediff(delivered_at, shipped_at) AS days_in_transit",
        "datediff(delivered_at, purchased_at) AS days_to_deliver",
        "(canceled_at > delivered_at) IS true AS canceled_after_delivery",
    )
