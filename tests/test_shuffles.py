"""Tests that rows are shuffled no more than necessary and that shuffle optimizations do not change results."""

import re
from datetime import date
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from starmart.jobs import DEFAULT_BATCH
from starmart.jobs.catalog import all_jobs
from starmart.operators import joins, key_filter
from starmart.plans import backfill, dimension_loads, loader, maintenance
from starmart.schemas import DIM_CUSTOMER, FACT_ORDERS, REJECTED_LINES, PENDING_ITEMS
from tests.building import DataFolder, to_sorted_csv_lines

ORDERS, ITEMS_EACH, PRODUCTS = 100, 3, 30
ORDER_LINE_COUNT = ORDERS * ITEMS_EACH
LONG_ID_LENGTH = 1000
BYTES_PER_UNIT = {"B": 1, "KiB": 2**10, "MiB": 2**20}


class ShuffleMetrics(NamedTuple):
    columns: set[str]
    rows: int
    size: float


class ShuffleReport(list):
    def rows_with(self, *columns):
        return sum(shuffle.rows for shuffle in self if shuffle.columns >= set(columns))

    def widest_with(self, *columns):
        """Return the largest average row size, in uncompressed bytes, among shuffles containing these columns."""
        return max(
            shuffle.size / shuffle.rows
            for shuffle in self
            if shuffle.rows and shuffle.columns >= set(columns)
        )


@pytest.fixture
def shuffles(spark, configure, monkeypatch):
    """Record shuffle metrics for every Parquet write, with automatic broadcast joins disabled."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.debug.maxToStringFields": "100",
        }
    )
    report = ShuffleReport()
    original_write = DataFrameWriter.parquet

    def record_shuffles_and_write(writer, *args, **options):
        writer._df.collect()
        plan = spark._jvm.PythonSQLUtils.explainString(
            writer._df._jdf.queryExecution(), "formatted"
        )
        outputs = dict(
            re.findall(r"\((\d+)\) ShuffleQueryStage.*\nOutput.*?: (.*)", plan)
        )
        stages = re.findall(
            r"ShuffleQueryStage \((\d+)\).*sizeInBytes=([\d.]+) (\w+).*rowCount=([\d.E+]+)",
            plan,
        )
        for stage_id, size, unit, row_count in set(stages):
            columns = set(re.findall(r"(\w+)#", outputs[stage_id]))
            report.append(
                ShuffleMetrics(
                    columns, int(float(row_count)), float(size) * BYTES_PER_UNIT[unit]
                )
            )
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffles_and_write)
    return report


@pytest.fixture
def shop(spark, tmp_path):
    """Create a synthetic dataset with many orders in the first extract and one order in the second."""
    order_fields = (
        "delivered,2017-01-05 10:00:00,2017-01-15 23:00:00,2017-01-15 00:00:00"
    )
    order_numbers = range(ORDERS)
    folder = DataFolder(spark, tmp_path / "data").deliver(
        "2018-01-01",
        orders="\n".join(f"o{n},c{n},{order_fields}" for n in order_numbers),
        order_items="\n".join(
            f"o{n // ITEMS_EACH},{n % ITEMS_EACH},p{n % PRODUCTS},s1,9.00,1"
            for n in range(ORDER_LINE_COUNT)
        ),
        payments="\n".join(f"o{n},boleto,1,30.00" for n in order_numbers),
        customers="\n".join(f"c{n},01001,sao paulo,SP" for n in order_numbers),
        products="\n".join(f"p{n},kind{n % 2},1,1,1,1" for n in range(PRODUCTS)),
        sellers="s1,13023,campinas,SP",
    )
    return folder.deliver(
        "2018-01-02",
        orders=f"late,c1,{order_fields}",
        order_items="late,1,p1,s1,9.00,1",
    )


@pytest.fixture
def run(spark, shop, tmp_path):
    """Return a function that runs a job on the shop dataset, writes the result and reads it back."""

    def run_job(job_name):
        all_jobs()[job_name](spark, shop.path).write.parquet(str(tmp_path / job_name))
        return spark.read.parquet(str(tmp_path / job_name))

    return run_job


def test_incremental_load_does_not_shuffle_previously_loaded_orders(
    shop, warehouse, request
):
    loader.load_extract(warehouse, shop.sources, date(2018, 1, 1))
    shuffles = request.getfixturevalue("shuffles")
    loader.load_extract(warehouse, shop.sources, date(2018, 1, 2))
    assert warehouse.read(FACT_ORDERS).count() == ORDER_LINE_COUNT + 1
    assert 0 < shuffles.rows_with("order_id") < ORDERS


@pytest.mark.parametrize("words", [1, key_filter.MAX_WORDS])
def test_sparse_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", words)
    left_df = spark.range(400).select(
        "id", F.nullif(F.col("id") % 200, F.lit(0)).alias("key")
    )
    right_df = spark.range(40).selectExpr(
        "nullif(id % 30 * 9, 0) AS key", "id AS partner"
    )
    for how, nulls_match in (
        ("inner", False),
        ("left", False),
        ("left_semi", True),
        ("left_anti", False),
    ):
        result_df = joins.sparse_join(
            left_df, right_df, "key", how, nulls_match=nulls_match
        )
        assert to_sorted_csv_lines(result_df) == to_sorted_csv_lines(
            joins.spread_join(left_df, right_df, "key", how, nulls_match=nulls_match)
        )


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_composite_key_lookup_preserves_nulls_and_duplicates(
    spark, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(joins, "_fingerprint", lambda keys: F.isnull(keys[0]))
    df = spark.createDataFrame(
        [("x", None), (None, "x"), ("x", "y"), ("x", "y"), ("z", "y")],
        "a string, b string",
    )
    lookup_df = spark.createDataFrame([("x", "known")], "a string, name string")
    result_df = joins.look_up_by_distinct_keys(
        df, ["a", "b"], lambda keys_df: keys_df.join(lookup_df, "a", "left")
    )
    assert to_sorted_csv_lines(result_df, "a", "b", "name") == [
        ",x,",
        "x,,known",
        "x,y,known",
        "x,y,known",
        "z,y,",
    ]


def test_backfill_shuffles_only_facts_that_may_need_rekeying(shop, warehouse, request):
    loader.catch_up(warehouse, shop.sources)
    shop.deliver("2018-01-02", customers="c1,20000,niteroi,RJ")
    shuffles = request.getfixturevalue("shuffles")
    backfill.splice_extract(warehouse, shop.sources, date(2018, 1, 2), DEFAULT_BATCH)
    assert to_sorted_csv_lines(
        warehouse.read(FACT_ORDERS).where(f"customer_key > {ORDERS}"), "order_id"
    ) == ["late"]
    assert (
        ORDER_LINE_COUNT
        < shuffles.rows_with("order_key", "customer_key")
        < 2 * ORDER_LINE_COUNT
    )


def test_fact_stream_shuffles_items_twice_and_never_shuffles_orders(run, shuffles):
    assert run("stream_fact_orders").count() == ORDER_LINE_COUNT + 1
    assert shuffles.rows_with("freight_value") == 2 * (ORDER_LINE_COUNT + 1)
    assert shuffles.rows_with("order_purchase_timestamp") == 0


def test_seller_existence_check_avoids_shuffling_items(shop, run, shuffles):
    shop.deliver(
        "2018-01-02",
        order_items="o1,7,p1,nobody,9.00,1 \n o1,8,p1,,9.00,1 \n o1,9,nothing,s1,9.00,1",
    )
    assert run("facts_at_purchase_version").count() == ORDER_LINE_COUNT + 1
    assert 0 < shuffles.rows_with("order_id", "seller_id") < ORDERS


def test_revenue_cube_counts_orders_without_shuffling_ids_per_grouping_set(
    run, shuffles
):
    totals_df = run("revenue_cube").where("rolled_up >= 6")
    assert to_sorted_csv_lines(
        totals_df, "product_category", "line_items", "orders"
    ) == [
        ",301,101",
        "kind0,150,100",
        "kind1,151,101",
    ]
    assert shuffles.rows_with("order_id", "spark_grouping_id") == 0


@pytest.fixture
def long_ids(spark, tmp_path):
    """Create a synthetic dataset with very long natural keys. One customer and one product arrive a day late."""
    customer_id, product_id, seller_id = (letter * LONG_ID_LENGTH for letter in "cps")
    order_fields = "delivered,2017-01-05 10:00:00,,"
    order_numbers = range(ORDERS)
    folder = DataFolder(spark, tmp_path / "data").deliver(
        "2018-01-01",
        orders="\n".join(
            f"o{n},{'late' if n == 1 else customer_id},{order_fields}"
            for n in order_numbers
        ),
        order_items="\n".join(
            f"o{n},1,{'late' if n == 2 else product_id},{seller_id},9.00,1"
            for n in order_numbers
        ),
        customers=f"{customer_id},01001,sao paulo,SP",
        products=f"{product_id},kind,1,1,1,1",
        sellers=f"{seller_id},13023,campinas,SP",
    )
    return folder.deliver(
        "2018-01-02", customers="late,01001,sao paulo,SP", products="late,kind,1,1,1,1"
    )


def assert_only_rejected_lines_have_long_ids(warehouse, shuffles):
    customer_id, product_id, seller_id = (letter * LONG_ID_LENGTH for letter in "cps")
    assert to_sorted_csv_lines(
        warehouse.read(REJECTED_LINES),
        "order_id",
        "customer_id",
        "product_id",
        "seller_id",
    ) == [
        f"o1,late,{product_id},{seller_id}",
        f"o2,{customer_id},late,{seller_id}",
    ]
    full_shuffles = ShuffleReport(
        shuffle for shuffle in shuffles if shuffle.rows >= ORDERS
    )
    assert full_shuffles.widest_with("price") < LONG_ID_LENGTH


def test_order_lines_are_shuffled_with_surrogate_keys_instead_of_natural_keys(
    long_ids, warehouse, request
):
    loader.load_extract(
        warehouse, long_ids.sources, date(2018, 1, 1), loader.DIMENSION_STEPS
    )
    shuffles = request.getfixturevalue("shuffles")
    loader.load_extract(warehouse, long_ids.sources, date(2018, 1, 1))
    assert_only_rejected_lines_have_long_ids(warehouse, shuffles)


def get_compression_codecs(df):
    file_metadata = map(pq.read_metadata, df.inputFiles())
    return {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    }


def test_facts_use_zstd_unless_session_sets_codec(shop, warehouse, configure):
    loader.catch_up(warehouse, shop.sources)
    assert get_compression_codecs(warehouse.read(FACT_ORDERS)) == {"ZSTD"}
    maintenance.compact_facts(warehouse)
    assert get_compression_codecs(warehouse.read(FACT_ORDERS)) == {"ZSTD"}
    configure({"spark.sql.parquet.compression.codec": "snappy"})
    maintenance.compact_facts(warehouse)
    assert get_compression_codecs(warehouse.read(FACT_ORDERS)) == {"SNAPPY"}


def test_dimension_rows_use_zstd_during_surrogate_key_assignment(
    shop, warehouse, monkeypatch
):
    codecs = set()
    monkeypatch.setattr(
        dimension_loads,
        "enforce",
        lambda keyed_df, spec: codecs.update(get_compression_codecs(keyed_df)),
    )
    loader.catch_up(
        warehouse, shop.sources, steps={DIM_CUSTOMER: dimension_loads.merge_customers}
    )
    assert (codecs, warehouse.read(DIM_CUSTOMER).count()) == ({"ZSTD"}, ORDERS)


def test_catch_up_keeps_natural_keys_only_for_possibly_missing_dimension_rows(
    long_ids, warehouse, request
):
    loader.catch_up(warehouse, long_ids.sources, steps=loader.DIMENSION_STEPS)
    shuffles = request.getfixturevalue("shuffles")
    loader.catch_up(warehouse, long_ids.sources)
    assert warehouse.read(FACT_ORDERS).count() == ORDERS
    assert_only_rejected_lines_have_long_ids(warehouse, shuffles)


def test_orphan_items_are_detected_in_order_line_join(shop, warehouse, request):
    shop.deliver(
        "2018-01-01",
        order_items="missing,1,p1,s1,9.00,1 \n missing,1,p1,s1,9.00,1 \n ,2,p1,s1,9.00,1",
    )
    loader.catch_up(warehouse, shop.sources, steps=loader.DIMENSION_STEPS)
    shuffles = request.getfixturevalue("shuffles")
    loader.catch_up(warehouse, shop.sources)
    assert to_sorted_csv_lines(
        warehouse.read(PENDING_ITEMS), "order_id", "product_id"
    ) == [",p1", "missing,p1", "missing,p1"]
    assert (
        warehouse.read(FACT_ORDERS).count(),
        warehouse.read(REJECTED_LINES).count(),
    ) == (ORDER_LINE_COUNT + 1, 0)
    assert shuffles.rows_with("order_id", "max") == 0


def test_resent_items_and_orders_are_deduplicated_in_join_shuffle(
    shop, warehouse, request
):
    shop.deliver(
        "2018-01-02",
        orders="o1,c1,shipped,2017-01-05 10:00:00,,",
        order_items="o1,1,p1,s1,7.00,1",
    )
    loader.catch_up(warehouse, shop.sources, steps=loader.DIMENSION_STEPS)
    shuffles = request.getfixturevalue("shuffles")
    loader.catch_up(warehouse, shop.sources)
    facts_df = warehouse.read(FACT_ORDERS).where("order_id = 'o1'")
    assert (
        to_sorted_csv_lines(facts_df, "price", "order_status")
        == ["9.00,delivered"] * ITEMS_EACH
    )
    assert shuffles.rows_with("customer_arrived") == ORDERS


def test_item_shuffle_excludes_product_versions_expired_before_arrival(
    spark, tmp_path, warehouse, request
):
    shop = DataFolder(spark, tmp_path / "data")
    version_count = 16
    entry_bytes = 32
    for day in range(1, version_count + 1):
        shop.deliver(f"2018-01-{day:02d}", products=f"p1,kind,{day},1,1,1")
    shop.deliver(
        f"2018-01-{version_count}",
        orders="o1,c1,delivered,2017-01-05 10:00:00,,",
        order_items="o1,1,p1,s1,9.00,1",
        customers="c1,01001,sao paulo,SP",
        sellers="s1,13023,campinas,SP",
    )
    loader.catch_up(warehouse, shop.sources, steps=loader.DIMENSION_STEPS)
    shuffles = request.getfixturevalue("shuffles")
    loader.catch_up(warehouse, shop.sources)
    assert to_sorted_csv_lines(warehouse.read(FACT_ORDERS), "product_key") == [
        str(version_count)
    ]
    assert shuffles.widest_with("price", "product_keys") < version_count * entry_bytes
