"""The six standard reports. Averages are over fact rows, so each order is weighted by its line item count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import date_attributes, month_start
from starmart.functions.numbers import rounded_mean, total
from starmart.functions.orders import delivery_bucket, is_revenue_status, is_delivered
from starmart.plans.sales import Sales


def monthly_revenue(sales: Sales) -> DataFrame:
    """Return revenue, freight, payments and counts per purchase month, oldest first, excluding void orders.

    Each line item stores its order's full payment, so `total_payment_collected` counts it once per line item. See
    `starmart.reports.revenue.payment_mix` for the amounts actually paid.
    """
    facts = sales.totals(
        "order_id",
        "order_status",
        "purchase_date",
        "price",
        "freight_value",
        "payment_value",
    )
    monthly_totals = (
        facts.where(is_revenue_status())
        .groupBy(month_start("purchase_date").alias("month"))
        .agg(
            total("price").alias("gross_revenue"),
            total("freight_value").alias("total_freight"),
            total(F.col("payment_value") * F.col("lines")).alias(
                "total_payment_collected"
            ),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("lines").alias("line_items"),
        )
    )
    date_cols = date_attributes("month")
    report = monthly_totals.select(
        *(date_cols[name].alias(name) for name in ("year", "month_name", "month_num")),
        "*"
    )
    return report.drop("month").orderBy("year", "month_num")


def top_categories(sales: Sales, k: int = 20) -> DataFrame:
    """Return the top `k` product categories by delivered revenue, with average review score and delivery delay."""
    return (
        sales.totals(
            "order_id",
            "order_status",
            "product_category",
            "price",
            "review_score",
            "delivery_days",
        )
        .where(is_delivered())
        .groupBy("product_category")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            total("price").alias("revenue"),
            rounded_mean("review_score", 2, weight="lines").alias("avg_review"),
            rounded_mean("delivery_days", 1, weight="lines").alias("avg_delivery_days"),
        )
        .orderBy(F.desc("revenue"), F.asc_nulls_last("product_category"))
        .limit(k)
    )


def state_revenue(sales: Sales) -> DataFrame:
    """Return delivered orders, customers, revenue and satisfaction per customer state, highest revenue first."""
    return (
        sales.totals(
            "order_id",
            "order_status",
            "customer_id",
            "customer_state",
            "price",
            "review_score",
        )
        .where(is_delivered())
        .groupBy("customer_state")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("customer_id").alias("unique_customers"),
            total("price").alias("revenue"),
            rounded_mean("review_score", 2, weight="lines").alias("avg_satisfaction"),
        )
        .orderBy(F.desc("revenue"), F.asc_nulls_last("customer_state"))
    )


def delivery_performance(sales: Sales) -> DataFrame:
    """Return the average review score per delay bucket, highest first. `orders` counts delivered line items."""
    return (
        sales.totals("order_status", "delivery_days", "review_score")
        .where(is_delivered() & F.isnotnull("delivery_days"))
        .groupBy(delivery_bucket("delivery_days").alias("delivery_bucket"))
        .agg(
            F.sum("lines").alias("orders"),
            rounded_mean("review_score", 2, weight="lines").alias("avg_review"),
        )
        .orderBy(F.desc_nulls_first("avg_review"), "delivery_bucket")
    )


def product_versions(products: DataFrame) -> DataFrame:
    """Return products with more than one SCD2 version, ordered by version count descending."""
    return (
        products.groupBy("product_id")
        .agg(
            F.count("*").alias("versions"),
            F.min("effective_date").alias("first_seen"),
            F.max("effective_date").alias("last_changed"),
        )
        .where("versions > 1")
        .orderBy(F.desc("versions"), "product_id")
    )


def recent_loads(audit_log: DataFrame, k: int = 50) -> DataFrame:
    """Return the `k` most recent table load attempts, latest first."""
    latest = audit_log.orderBy(F.desc("run_at"), F.desc("log_id")).limit(k)
    return latest.select(
        "batch_id",
        "table_name",
        "rows_inserted",
        "rows_updated",
        "rows_skipped",
        "status",
        "run_at",
    )
