"""Summary tables that aggregate the order facts by month and by order."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numbers import total
from starmart.functions.orders import is_revenue_status, is_delivered
from starmart.operators.history import not_in_batches
from starmart.operators.joins import union_all
from starmart.plans.audit import LoadCounts
from starmart.plans.intake import Intake
from starmart.plans.sales import Sales
from starmart.plans.warehouse import Warehouse
from starmart.schemas import FACT_ORDERS, MONTHLY_REFRESHES, MONTHLY_SUMMARY


def build_order_summary(sales: Sales) -> DataFrame:
    """Aggregate to one row per order, so the payment and review values repeated on its lines are counted once."""
    order_columns = (
        "order_id",
        "order_status",
        "purchase_date",
        "delivery_days",
        "payment_value",
        "review_score",
    )
    facts = sales(*order_columns, "product_id", "seller_id", "price", "freight_value")
    return facts.groupBy("order_id").agg(
        F.min("purchase_date").alias("purchase_date"),
        F.count("*").alias("line_items"),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("seller_id").alias("sellers"),
        total("price").alias("total_price"),
        total("freight_value").alias("total_freight"),
        F.max("payment_value").alias("payment_value"),
        F.max("review_score").alias("review_score"),
        F.max("delivery_days").alias("delivery_days"),
        (F.count_if(is_delivered()) > 0).alias("delivered"),
    )


def refresh_monthly_summary(
    warehouse: Warehouse, intake: Intake
) -> dict[str, LoadCounts]:
    """Load step: recompute only the purchase months to which each batch added revenue.

    Every refresh is recorded in a separate log, which shows how late-arriving lines changed seemingly closed months.
    """
    facts = warehouse.read_stored(FACT_ORDERS).where(is_revenue_status())
    in_current_batches = F.col("etl_batch_id").isin(intake.batch_ids)
    batch_months = (
        facts.where(in_current_batches)
        .select("etl_batch_id", "purchase_month")
        .distinct()
        .collect()
    )
    months = sorted({row.purchase_month for row in batch_months})
    refreshes = _compute_running_monthly_metrics(
        facts.where(F.col("purchase_month").isin(months))
    ).where(in_current_batches)
    warehouse.replace_partitions(MONTHLY_REFRESHES, refreshes, intake.batch_ids)
    _publish_months(warehouse, months)
    return {
        batch_id: LoadCounts(
            updated=sum(row.etl_batch_id == batch_id for row in batch_months)
        )
        for batch_id in intake.batch_ids
    }


def roll_back_monthly_refresh(warehouse: Warehouse, batch_id: str) -> None:
    """Recompute the months affected by a batch without its facts, and delete its refresh log entries."""
    refreshes = warehouse.read_stored(MONTHLY_REFRESHES).where(
        F.col("etl_batch_id") == batch_id
    )
    if not refreshes.isEmpty():
        restate_months(warehouse, refreshes, without_batches=[batch_id])
        warehouse.table(MONTHLY_REFRESHES).clear_partitions([batch_id])


def restate_months(
    warehouse: Warehouse, affected_rows: DataFrame, without_batches: Sequence[str] = ()
) -> None:
    """Recompute the monthly summary, if it exists, for each `purchase_month` in `affected_rows`."""
    if not warehouse.table(MONTHLY_SUMMARY).exists():
        return
    months = [
        row.purchase_month
        for row in affected_rows.select("purchase_month").distinct().collect()
    ]
    metrics = (
        warehouse.read_stored(FACT_ORDERS)
        .where(
            F.col("purchase_month").isin(months)
            & is_revenue_status()
            & not_in_batches(without_batches)
        )
        .groupBy("purchase_month")
        .agg(
            F.count("*").alias("line_items"),
            total("price").alias("gross_revenue"),
            F.count_distinct("order_id").alias("order_count"),
        )
    )
    warehouse.replace_partitions(MONTHLY_SUMMARY, metrics, months)


def _compute_running_monthly_metrics(facts: DataFrame) -> DataFrame:
    """Compute each month's running totals by batch, counting an order in the first batch with one of its lines."""
    batch_columns = ("etl_batch_id", "load_date")
    first_batches = facts.groupBy("purchase_month", "order_id").agg(
        F.min(F.struct(*batch_columns)).alias("first")
    )
    orders = first_batches.selectExpr("purchase_month", "first.*", "true AS is_order")
    lines = facts.selectExpr(
        "purchase_month", *batch_columns, "price", "true AS is_line"
    )
    per_batch = (
        union_all([lines, orders])
        .groupBy("purchase_month", *batch_columns)
        .agg(
            F.count("is_line").alias("new_lines"),
            F.sum("price").alias("revenue"),
            F.count("is_order").alias("orders"),
        )
    )
    running_window = Window.partitionBy("purchase_month").orderBy("etl_batch_id")
    delta_columns = {
        "line_items": "new_lines",
        "gross_revenue": "revenue",
        "order_count": "orders",
    }
    return per_batch.withColumns(
        {
            name: F.sum(delta).over(running_window)
            for name, delta in delta_columns.items()
        }
    )


def _publish_months(warehouse: Warehouse, months: Sequence[date]) -> None:
    """Overwrite the summary partitions for `months` with their latest refresh."""
    latest = (
        warehouse.read_stored(MONTHLY_REFRESHES)
        .where(F.col("purchase_month").isin(months))
        .groupBy("purchase_month")
        .agg(
            *(
                F.max_by(name, "etl_batch_id").alias(name)
                for name in MONTHLY_SUMMARY.columns[1:]
            )
        )
    )
    warehouse.replace_partitions(MONTHLY_SUMMARY, latest, months)
