"""Tests that approximate aggregates stay within their stated error bounds."""

from pyspark.sql import functions as F

from starmart.jobs import reports
from starmart.reports.estimates import estimate_best_sellers, estimate_unique_customers


def test_unique_customer_estimate_is_independent_of_sketch_grouping(spark):
    def estimate_customer_count(month_expr):
        buyers_df = spark.range(9000).selectExpr(
            f"{month_expr} AS purchase_month", "'SP' AS customer_state", "id"
        )
        sketches_df = buyers_df.groupBy("purchase_month", "customer_state").agg(
            F.count("*").alias("line_items"), F.hll_sketch_agg("id", 14).alias("buyers")
        )
        return (
            estimate_unique_customers(sketches_df)
            .where("level = 'all'")
            .first()
            .customers_estimate
        )

    assert (
        estimate_customer_count("id % 40")
        == estimate_customer_count("id DIV 300")
        == estimate_customer_count("1")
    )


def assert_finds_best_sellers(actual_rows, items_df):
    for member_type in ("product", "seller"):
        exact_units = dict(
            items_df.where(f"{member_type}_id IS NOT NULL")
            .groupBy(f"{member_type}_id")
            .count()
            .collect()
        )
        total_units = sum(exact_units.values())
        estimates_by_id = {
            row.member_id: row for row in actual_rows if row.member_type == member_type
        }
        assert {
            member_id
            for member_id, count in exact_units.items()
            if count >= 0.002 * total_units
        } <= estimates_by_id.keys()
        for member_id, row in estimates_by_id.items():
            assert (
                row.total_units == total_units
                and exact_units[member_id] >= 0.0015 * total_units
            )
            assert (
                abs(row.units_estimate - exact_units[member_id]) <= 0.0005 * total_units
            )


def test_best_sellers(spark, small_dir):
    items_df = spark.read.parquet(f"{small_dir}/raw_order_items.parquet")
    assert_finds_best_sellers(
        reports.approx_best_sellers(spark, small_dir).collect(), items_df
    )


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    items_df = spark.range(0, 300_000, numPartitions=6).selectExpr(
        "string(IF(id % 500 < 100, id % 500, -id)) AS product_id",
        "string(IF(id % 700 < 300, id % 700, -id)) AS seller_id",
    )
    assert_finds_best_sellers(estimate_best_sellers(items_df).collect(), items_df)
    assert estimate_best_sellers(items_df.where("product_id IS NULL")).collect() == []
