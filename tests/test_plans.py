"""Tests that query plans scale to large and skewed datasets."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from starmart.jobs.catalog import all_jobs
from starmart.plans.sales import sales_from_sources
from starmart.reports import standard
from starmart.schemas import SOURCE_COLUMNS
from starmart.sources.extracts import Sources
from tests.building import FIRST_DAY, DataFolder

FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "InPandas",
    "Broadcast",
)


@pytest.mark.parametrize("name", ["top_categories", "customer_rfm"])
def test_no_cross_join_python_udf_or_forced_broadcast(
    spark, tiny_dir, configure, monkeypatch, capsys, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **options):
        writer._df.explain()
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    all_jobs()[name](spark, tiny_dir).explain()
    physical_plans = capsys.readouterr().out
    assert [
        operator for operator in FORBIDDEN_OPERATORS if operator in physical_plans
    ] == []
    assert not re.search(
        r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", physical_plans
    )


def test_monthly_revenue_counts_lines_without_join_explosion(spark, tmp_path):
    sources = DataFolder(spark, tmp_path).deliver("2018-01-01", **FIRST_DAY).sources
    source_dfs = {name: sources[name] for name in SOURCE_COLUMNS}
    for name in ("orders", "order_items"):
        source_dfs[name] = (
            sources[name]
            .where("order_id = 'o2'")
            .withColumn("copy", F.expr("explode(sequence(1, 200000))"))
        )
    [revenue_row] = standard.monthly_revenue(
        sales_from_sources(Sources.of(spark, source_dfs))
    ).collect()
    assert (revenue_row.line_items, revenue_row.order_count) == (200_000**2, 1)
    assert revenue_row.total_payment_collected == Decimal("88.00") * 200_000**2
