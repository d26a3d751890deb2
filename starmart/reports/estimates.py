"""Approximations of expensive reports, using sketches with known error bounds and deterministic sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import month_start
from starmart.functions.orders import is_delivered
from starmart.operators.joins import spread_join
from starmart.operators.ordered import OrderedGroups, group_sum, preceding_sum
from starmart.plans.sales import Sales
from starmart.sources.scratch import materialize

# 2**14 registers give a standard error of 0.8 percent in at most 16 KB.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# With this many counters, the count error per ID is at most about 0.02 percent of total units.
MAX_TRACKED_IDS = 10_000
# Per-partition sketches are first merged into this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 512


def build_buyer_sketches(sales: Sales) -> DataFrame:
    """Aggregate delivered line items into counts and mergeable HLL buyer sketches per month and customer state."""
    return (
        sales.totals("customer_id", "customer_state", "purchase_date", "order_status")
        .where(is_delivered())
        .groupBy(month_start("purchase_date").alias("purchase_month"), "customer_state")
        .agg(
            F.sum("lines").alias("line_items"),
            F.hll_sketch_agg("customer_id", HLL_PRECISION).alias("buyers"),
        )
    )


def estimate_unique_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month and state, per month, per state and overall from `build_buyer_sketches`."""
    levels = F.lit(["month_state", "month", "state", "all"])
    merged_sketches = sketches.cube("purchase_month", "customer_state").agg(
        levels[F.grouping_id().cast("int")].alias("level"),
        F.sum("line_items").alias("line_items"),
        F.hll_union_agg("buyers").alias("buyers"),
    )
    # Union each sketch with itself so that the estimate depends only on its registers, not on insertion order.
    customers_estimate = F.hll_sketch_estimate(F.hll_union("buyers", "buyers")).alias(
        "customers_estimate"
    )
    return merged_sketches.select(
        "level", "purchase_month", "customer_state", "line_items", customers_estimate
    )


def estimate_price_quantiles(
    sales: Sales, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate price percentiles per product category. Each estimate is a price observed in that category."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        sales("product_category", "price")
        .groupBy("product_category")
        .agg(
            F.count("*").alias("line_items"),
            F.percentile_approx("price", quantiles, QUANTILE_ACCURACY).alias("prices"),
        )
        .select(
            "*",
            F.inline(F.arrays_zip(F.lit(list(percentiles)), "prices")).alias(
                "percentile", "price_estimate"
            ),
        )
        .select("product_category", "percentile", "line_items", "price_estimate")
    )


def estimate_best_sellers(items: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the products and sellers with at least `min_share` of total units, using a frequent-items sketch.

    The threshold is lowered by the sketch's error bound, so there are no false negatives, but IDs just below
    `min_share` may be included.
    """
    max_tracked = max(MAX_TRACKED_IDS, round(20 / min_share))
    partial_sketches = (
        items.selectExpr(
            "stack(2, 'product', product_id, 'seller', seller_id) AS (member_type, member_id)"
        )
        .where("member_id IS NOT NULL")
        .groupBy("member_type", F.spark_partition_id() % MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(member_id, {max_tracked}) AS sketch"),
            F.count("*").alias("units"),
        )
    )
    sketches = partial_sketches.groupBy("member_type").agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        F.sum("units").alias("total_units"),
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {round(2 / min_share)})) AS (member_id, units_estimate)"
    candidates = sketches.selectExpr("member_type", top_k_expr, "total_units")
    return candidates.where(
        F.col("units_estimate") >= F.col("total_units") * min_share * 7 / 8
    )


def sample_orders(sales: Sales, downsample_factor: int = 10) -> DataFrame:
    """Sample one in `downsample_factor` orders, stratified by month, and return all of their line items.

    Orders are selected by a hash of their ID, so the sample is deterministic. `weight` scales the sample up to
    the full month.
    """
    facts = materialize(
        sales("order_id", "order_item_id", "product_id", "price", "purchase_date")
    )
    orders = facts.groupBy("order_id").agg(
        month_start(F.min("purchase_date")).alias("purchase_month")
    )
    ranked = OrderedGroups.of(
        materialize(orders), ["purchase_month"], [F.md5("order_id"), "order_id"]
    ).scan(ahead=preceding_sum(F.lit(1)), orders=group_sum(F.lit(1)))
    sampled_orders = (
        ranked.rows.selectExpr(
            "*", f"(orders + {downsample_factor - 1}) DIV {downsample_factor} AS taken"
        )
        .where("ahead < taken")
        .selectExpr("order_id", "purchase_month", "orders / taken AS weight")
    )
    return spread_join(facts, sampled_orders, "order_id").select(
        "purchase_month", "order_id", "order_item_id", "product_id", "price", "weight"
    )
