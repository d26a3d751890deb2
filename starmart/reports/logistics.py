"""Delivery performance reports for sellers and shipping lanes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import FIRST_DAY, date_series
from starmart.functions.numbers import amount_or_zero
from starmart.functions.orders import is_canceled, is_delivered, is_void
from starmart.operators.joins import spread_join
from starmart.operators.ranking import exact_percentiles, histogram, with_rank
from starmart.plans.lines import build_order_headers
from starmart.plans.sales import Sales, with_distance
from starmart.sources.scratch import materialize


def seller_scorecard(sales: Sales, sellers: DataFrame) -> DataFrame:
    """Return each seller's order and cancellation counts, plus revenue, late rate and reviews for delivered items.

    `state_rank` ranks sellers by revenue within their state; ties share a rank.
    """
    delivered = is_delivered()
    metrics = (
        sales(
            "seller_id",
            "order_id",
            "order_status",
            "price",
            "delivery_days",
            "review_score",
        )
        .groupBy("seller_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count_if(is_canceled()).alias("canceled_lines"),
            F.sum(F.when(delivered, F.col("price"))).alias("revenue"),
            F.avg(F.when(delivered, F.expr("int(delivery_days > 0)"))).alias(
                "late_share"
            ),
            F.avg(F.when(delivered, F.col("review_score"))).alias("avg_review"),
        )
    )
    scorecards = sellers.select("seller_id", "seller_state").join(
        metrics, "seller_id", "left"
    )
    scorecards = scorecards.fillna(0, ["orders", "canceled_lines"]).withColumn(
        "revenue", amount_or_zero("revenue")
    )
    scorecards = materialize(scorecards)
    return with_rank(
        scorecards,
        ["seller_state"],
        by_falling="revenue",
        identity="seller_id",
        name="state_rank",
    )


def shipping_distance_bands(
    sales: Sales, geolocation: DataFrame, band_km: int = 250
) -> DataFrame:
    """Return the average freight and delay of delivered line items per seller-to-customer distance band.

    Line items with an unknown distance form their own band.
    """
    facts = sales(
        "order_status",
        "seller_zip_code",
        "customer_zip_code",
        "freight_value",
        "delivery_days",
    )
    return (
        with_distance(facts.where(is_delivered()), geolocation)
        .groupBy(
            (F.floor(F.col("distance_km") / band_km) * band_km)
            .cast("int")
            .alias("band_km")
        )
        .agg(
            F.count("*").alias("line_items"),
            F.avg("distance_km").alias("avg_km"),
            F.expr(
                "try_divide(double(sum(freight_value)), count(freight_value)) AS avg_freight"
            ),
            F.avg("delivery_days").alias("avg_delivery_days"),
        )
    )


def lane_lateness(sales: Sales) -> DataFrame:
    """Return exact delivery delay percentiles for each shipping lane (seller state to customer state)."""
    keys = ["seller_state", "customer_state"]
    delay_counts = histogram(
        sales(*keys, "order_status", "delivery_days").where(is_delivered()),
        keys,
        "delivery_days",
    )
    lane_counts = delay_counts.groupBy(*keys).agg(
        F.sum("frequency").alias("line_items"),
        F.expr("sum(IF(delivery_days > 0, frequency, 0)) AS late_lines"),
    )
    percentiles = exact_percentiles(
        delay_counts, keys, "delivery_days", (50, 90, 99, 100)
    )
    delay_percentiles = percentiles.toDF(
        *keys, "p50_days", "p90_days", "p99_days", "max_days"
    )
    return spread_join(lane_counts, delay_percentiles, keys, nulls_match=True)


def open_order_backlog(orders: DataFrame) -> DataFrame:
    """Count the open orders on each calendar day, and how many of them are past their estimated delivery date.

    Each order emits +1 on the day it enters a count and -1 on the day it leaves; a running sum gives daily totals.
    """
    intervals = (
        build_order_headers(orders)
        .where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.min("purchase_date").alias("opened"),
            F.max("delivered_date").alias("closed"),
            F.max("estimated_date").alias("promised"),
            F.count_if(is_void()).alias("void_rows"),
        )
        .where("void_rows = 0 AND opened IS NOT NULL")
        .selectExpr(
            "closed",
            "stack(2, false, opened, true, IF(promised IS NULL, NULL, greatest(opened, date_add(promised, 1))))"
            " AS (overdue, start)",
        )
        .where("start IS NOT NULL AND (closed IS NULL OR start < closed)")
    )
    deltas = (
        intervals.selectExpr("overdue", "stack(2, start, 1, closed, -1) AS (day, step)")
        .where("day IS NOT NULL")
        .groupBy(F.greatest("day", F.lit(FIRST_DAY)).alias("full_date"))
        .agg(
            F.expr("sum(IF(overdue, 0, step)) AS open_orders"),
            F.expr("sum(IF(overdue, step, 0)) AS overdue_orders"),
        )
    )
    daily_deltas = (
        date_series(orders.sparkSession).join(deltas, "full_date", "left").fillna(0)
    )
    # This unpartitioned window is safe: it has one row per calendar day, regardless of order volume.
    running_window = Window.orderBy("full_date")
    return daily_deltas.select(
        F.col("full_date").alias("snapshot_date"),
        *(
            F.sum(name).over(running_window).alias(name)
            for name in ("open_orders", "overdue_orders")
        ),
    )
