"""Order lines: order rows joined to item rows on order id. Duplicates on either side fan out."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import in_calendar
from starmart.functions.numbers import MONEY_TYPE
from starmart.operators.history import collect_timeline
from starmart.operators.joins import (
    many_to_many_join,
    may_have_hot_keys,
    spread_join,
    union_all,
)
from starmart.operators.ordered import find_large_groups
from starmart.plans.members import get_first_arrival_dates
from starmart.sources.extracts import Sources

MEMBERS = ("customer", "product", "seller")
ITEM_MEMBER_IDS = ("product_id", "seller_id")
LINE_KEY = ("order_id", "order_item_id")

# Rejection reasons that only drop the line, even in strict mode. Any other reason fails a strict load.
DROPPABLE_REASONS = ("unknown_customer", "unknown_product")

# Aggregate functions for order-level payment and review metrics, valid for both raw rows and partial aggregates.
_PAYMENT_AGGREGATES = {
    "payment_value": F.sum,
    "payment_installments": F.max,
    "payment_type": F.max,
}
_REVIEW_AGGREGATES = {"score_total": F.sum, "scores": F.sum}


def build_order_headers(orders: DataFrame) -> DataFrame:
    """Build order headers with timestamps cast to dates. `delivery_days` is the delivery delay; negative if early."""
    return orders.selectExpr(
        "order_id",
        "customer_id",
        "order_status",
        "CAST(order_purchase_timestamp AS date) AS purchase_date",
        "CAST(order_delivered_customer_date AS date) AS delivered_date",
        "CAST(order_estimated_delivery_date AS date) AS estimated_date",
        "datediff(order_delivered_customer_date, order_estimated_delivery_date) AS delivery_days",
        "extract_date AS order_extract_date",
    )


def join_lines(items: DataFrame, headers: DataFrame, orders: DataFrame) -> DataFrame:
    """Join items to order headers. The raw `orders` are used to detect skewed order ids that need splitting."""
    return many_to_many_join(headers, items, "order_id", sized_by=orders)


def has_only_small_orders(sources: Sources) -> bool:
    """Return whether each order's headers, items, payments and reviews fit in a single task."""
    ids = union_all(
        sources[name].select("order_id")
        for name in ("order_items", "payments", "reviews")
    ).dropna()
    return find_large_groups(ids, ["order_id"]).isEmpty() and not may_have_hot_keys(
        sources["orders"], "order_id"
    )


def join_lines_and_metrics(
    items: DataFrame,
    headers: DataFrame,
    metrics: DataFrame,
    orders: DataFrame,
    small_orders: bool,
) -> DataFrame:
    """Join items and headers as in `join_lines`, and add the order-level `metrics`.

    With `small_orders`, all three are joined in one shuffle, and items without a matching header are kept with a
    null `has_order`. Otherwise each join shuffles separately so that skewed partitions can be split.
    """
    headers = headers.withColumn("has_order", F.lit(True))
    if small_orders:
        return headers.join(metrics, "order_id", "left").join(
            items.where("order_id IS NOT NULL"), "order_id", "right"
        )
    return join_lines(items, spread_join(headers, metrics, "order_id", "left"), orders)


def of_orders(df: DataFrame, order_ids: DataFrame) -> DataFrame:
    return spread_join(df, order_ids, "order_id", "left_semi")


def aggregate_order_payments(payments: DataFrame, *extra_keys: Column) -> DataFrame:
    """Aggregate payments per order: total value, max installments and max payment type, each computed independently."""
    aggregated = payments.groupBy("order_id", *extra_keys).agg(
        *(agg_fn(c).alias(c) for c, agg_fn in _PAYMENT_AGGREGATES.items())
    )
    return aggregated.withColumn(
        "payment_value", F.col("payment_value").cast(MONEY_TYPE)
    )


def aggregate_order_reviews(reviews: DataFrame) -> DataFrame:
    """Compute the mean review score per order, rounded to an integer (half away from zero)."""
    return reviews.groupBy("order_id").agg(
        F.round(F.avg("review_score")).cast("smallint").alias("review_score")
    )


def aggregate_order_metrics(payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Combine `aggregate_order_payments` and `aggregate_order_reviews` in one shuffle that a join can reuse."""
    payment_aggs = (
        agg_fn(name).alias(name) for name, agg_fn in _PAYMENT_AGGREGATES.items()
    )
    score = F.round(F.avg("review_score")).cast("smallint").alias("review_score")
    metrics = (
        _union_payments_and_reviews(payments, reviews)
        .groupBy("order_id")
        .agg(*payment_aggs, score)
    )
    return metrics.withColumn("payment_value", F.col("payment_value").cast(MONEY_TYPE))


def _union_payments_and_reviews(
    payments: DataFrame, reviews: DataFrame, *extra_cols: Column
) -> DataFrame:
    payment_rows = payments.select("order_id", *extra_cols, *_PAYMENT_AGGREGATES)
    return union_all(
        [payment_rows, reviews.select("order_id", *extra_cols, "review_score")]
    )


def with_order_metrics(
    df: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Add order-level payment and review metrics to each row."""
    return spread_join(
        df, aggregate_order_metrics(payments, reviews), "order_id", "left"
    )


def build_metric_timelines(
    payments: DataFrame,
    reviews: DataFrame,
    start_date: date,
    small_orders: bool = False,
) -> DataFrame:
    """Build a `figures` timeline per order: cumulative payment and review metrics at each extract from `start_date`.

    With `small_orders`, rows are repartitioned by order up front; otherwise they are pre-aggregated first.
    """
    df = _union_payments_and_reviews(
        payments, reviews, F.greatest("extract_date", F.lit(start_date)).alias("since")
    )
    df = df.where("order_id IS NOT NULL")
    per_extract = (df.repartition("order_id") if small_orders else df).groupBy(
        "order_id", "since"
    )
    payment_aggs = (
        agg_fn(name).alias(name) for name, agg_fn in _PAYMENT_AGGREGATES.items()
    )
    review_aggs = F.sum("review_score").alias("score_total"), F.count(
        "review_score"
    ).alias("scores")
    # At this point an order has one row per extract, regardless of how many payments and reviews it has.
    running_window = Window.partitionBy("order_id").orderBy("since")
    cumulative = per_extract.agg(*payment_aggs, *review_aggs).select(
        "order_id",
        "since",
        *(
            agg_fn(name).over(running_window).alias(name)
            for name, agg_fn in (_PAYMENT_AGGREGATES | _REVIEW_AGGREGATES).items()
        ),
    )
    metrics = cumulative.withColumns(
        {
            "payment_value": F.col("payment_value").cast(MONEY_TYPE),
            "review_score": F.expr(
                "CAST(round(try_divide(score_total, scores)) AS smallint)"
            ),
        }
    )
    # Rows are already sorted by order, and a window buffers one order at a time. A groupBy would buffer and sort all.
    order_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    entries = collect_timeline("since", *_PAYMENT_AGGREGATES, "review_score").over(
        order_window
    )
    timelines = metrics.withColumns(
        {"figures": entries, "first_since": F.min("since").over(order_window)}
    )
    return timelines.where("since = first_since").select("order_id", "figures")


def prepare_order_lines(sources: Sources) -> DataFrame:
    """Build all order lines with their dates and delivery delay. Order-level metrics are repeated on each line."""
    headers = with_order_metrics(
        build_order_headers(sources["orders"]), sources["payments"], sources["reviews"]
    )
    return join_lines(sources["order_items"], headers, sources["orders"])


def with_rejection_reason(
    lines: DataFrame, missing_refs: Mapping[str, Column], lacks_day: Column
) -> DataFrame:
    """Add `reason`, the first fact table check that a line fails (if any), and whether the failure is `fatal`.

    `missing_refs` maps each referenced entity, such as the customer, to a condition that is true if it is missing.
    """
    violations = {
        **{f"unknown_{name}": is_missing for name, is_missing in missing_refs.items()},
        "purchase_date": lacks_day,
        "null_item_id": F.isnull("order_item_id"),
        "null_price": F.isnull("price"),
    }
    reason = F.coalesce(
        *(F.when(condition, name) for name, condition in violations.items())
    )
    return lines.withColumn("reason", reason).withColumn(
        "fatal", ~F.col("reason").isin(*DROPPABLE_REASONS)
    )


def get_member_arrival_dates(sources: Sources) -> dict[str, DataFrame]:
    """Return the source ids and their first arrival dates (`arrived`) for each of `MEMBERS`."""
    return {
        member: get_first_arrival_dates(sources[f"{member}s"], f"{member}_id")
        for member in MEMBERS
    }


def with_arrival_dates(
    df: DataFrame, arrivals: Mapping[str, DataFrame], *members: str
) -> DataFrame:
    for member in members:
        arrival_dates = arrivals[member].withColumnRenamed(
            "arrived", f"{member}_arrived"
        )
        df = spread_join(df, arrival_dates, f"{member}_id", "left")
    return df


def validate_source_lines(sources: Sources) -> DataFrame:
    """Build the lines of all extracts and flag those that would be rejected, without surrogate key lookups.

    Adds the columns of `with_rejection_reason`, plus `customer_arrived`, `product_arrived` and `seller_arrived`.
    """
    headers = build_order_headers(sources["orders"])
    return validate_lines(
        sources,
        headers,
        get_member_arrival_dates(sources),
        in_calendar("purchase_date"),
    )


def validate_lines(
    sources: Sources,
    headers: DataFrame,
    arrivals: Mapping[str, DataFrame],
    is_in_calendar: Column,
) -> DataFrame:
    """Like `validate_source_lines`, but against the given members. `is_in_calendar` tests a header's purchase date."""
    items = with_arrival_dates(sources["order_items"], arrivals, "product", "seller")
    joined = join_lines(
        items, with_arrival_dates(headers, arrivals, "customer"), sources["orders"]
    )
    missing_refs = {member: F.isnull(f"{member}_arrived") for member in MEMBERS}
    return with_rejection_reason(
        joined, missing_refs, lacks_day=~is_in_calendar.eqNullSafe(True)
    )
