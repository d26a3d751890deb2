"""Tests that load tasks hold no more rows than necessary, even when most order lines have no dimension match."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from starmart.plans import lines, lookups
from starmart.schemas import DIM_SELLER
from tests.building import DataFolder, to_sorted_csv_lines


def test_null_join_keys_do_not_cause_partition_skew(spark, warehouse, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    warehouse.replace(
        DIM_SELLER, spark.sql("SELECT 1 AS seller_key, 's1' AS seller_id")
    )
    # Synthetic data: many order lines for a missing seller, a duplicate line, and lines with null IDs.
    missing_seller_rows = [(f"o{n}", None, "late") for n in range(400)]
    edge_case_rows = [
        ("o1", 1, None),
        ("o1", 1, None),
        (None, 1, None),
        ("o2", 2, None),
        (None, None, None),
    ]
    rejected_df = spark.createDataFrame(
        missing_seller_rows + edge_case_rows,
        "order_id string, seller_key bigint, seller_id string",
    )
    result_df = lookups.with_member_ids(rejected_df, warehouse, ["seller"])
    expected = [
        "o1,1,s1",
        "o1,1,s1",
        ",1,s1",
        "o2,2,",
        ",,",
        *(f"{order_id},,late" for order_id, _, _ in missing_seller_rows),
    ]
    assert to_sorted_csv_lines(result_df) == sorted(expected)
    rows_per_partition = dict(
        result_df.groupBy(F.spark_partition_id()).count().collect()
    )
    assert max(rows_per_partition.values()) < len(missing_seller_rows) / 4


@pytest.mark.parametrize("small_orders", [True, False])
def test_metric_timelines_are_built_per_order_and_stay_sorted_by_join_key(
    spark, tmp_path, small_orders
):
    # Synthetic data: a duplicate payment, rows with a null order ID, and rows with null values.
    shop = DataFolder(spark, tmp_path / "data")
    shop.deliver(
        "2018-01-01",
        payments="o1,boleto,1,5.00 \n o1,boleto,1,5.00 \n ,boleto,1,9.00",
        reviews="o2,",
    )
    shop.deliver("2018-01-02", payments="o3,,,", reviews="o1,4 \n ,1")
    shop.deliver("2018-01-03", payments="o1,voucher,3,1.00", reviews="o1,5")
    payments_df = shop.sources["payments"]
    reviews_df = shop.sources["reviews"]
    start_date = date(2018, 1, 2)
    timelines_df = lines.build_metric_timelines(
        payments_df, reviews_df, start_date, small_orders
    )
    assert to_sorted_csv_lines(
        timelines_df.select("order_id", F.inline("figures"))
    ) == [
        "o1,2018-01-02,10.00,1,boleto,4",
        "o1,2018-01-03,11.00,3,voucher,5",
        "o2,2018-01-02,,,,",
        "o3,2018-01-02,,,,",
    ]
    assert timelines_df.count() == 3
    assert lines.build_metric_timelines(
        payments_df.limit(0), reviews_df.limit(0), start_date, small_orders
    ).isEmpty()

    plan = (
        timelines_df.sortWithinPartitions("order_id")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    last_stage = plan.partition("Exchange")[0]
    assert re.findall(r"\bSort\b|HashAggregate", last_stage) == ["Sort"]
