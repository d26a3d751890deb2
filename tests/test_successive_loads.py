"""Tests for state carried between loads: pending items, rejected batches and strict validation against stored rows."""

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from starmart.batch import Batch
from starmart.operators.constraints import ConstraintViolation
from starmart.plans import loader
from starmart.plans.end_to_end import run_drop
from starmart.schemas import DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDERS, SOURCE_COLUMNS
from starmart.sources.extracts import Sources
from starmart.sources.jdbc import Database
from tests.building import FIRST_DAY, DataFolder, to_sorted_csv_lines, split_lines

DAYS = [date(2025, 1, day) for day in (15, 16, 17)]
CUSTOMERS_ONLY = {DIM_CUSTOMER: loader.STAR_STEPS[DIM_CUSTOMER]}


def write_csv_folder(folder, **csv_by_source):
    folder.mkdir()
    for source, csv_text in csv_by_source.items():
        (folder / f"{source}.csv").write_text(
            "\n".join([",".join(SOURCE_COLUMNS[source]), *split_lines(csv_text)])
        )
    return str(folder)


def test_file_drop_without_orders_or_items_loads_dimensions(spark, tmp_path):
    landing_dir = write_csv_folder(tmp_path / "drop", customers="c1", payments="")
    warehouse = run_drop(
        spark, landing_dir, str(tmp_path / "warehouse"), datetime(2025, 1, 15, 9)
    )
    assert (
        warehouse.read(DIM_CUSTOMER).count(),
        warehouse.read(FACT_ORDERS).count(),
    ) == (1, 0)


def test_rejects_load_that_skips_an_extract(spark, warehouse, tmp_path):
    shop = DataFolder(spark, tmp_path / "shop")
    for extract_date in DAYS:
        shop.deliver(str(extract_date), customers=f"c{extract_date.day}")
    loader.load_extract(warehouse, shop.sources, DAYS[0], CUSTOMERS_ONLY)
    with pytest.raises(loader.SkippedExtractError, match="2025-01-16"):
        loader.load_extract(warehouse, shop.sources, DAYS[2], CUSTOMERS_ONLY)
    loader.catch_up(warehouse, shop.sources, steps=CUSTOMERS_ONLY)
    assert to_sorted_csv_lines(warehouse.read(DIM_CUSTOMER), "customer_id") == [
        "c15",
        "c16",
        "c17",
    ]


def test_merge_writes_only_new_versions(spark, warehouse, tmp_path):
    shop = DataFolder(spark, tmp_path / "shop")
    for extract_date, customers in zip(
        DAYS, ["c1,1,itu \n c2,1,itu", "c1,1,itu", "c2,1,santos"]
    ):
        loader.load_extract(
            warehouse,
            shop.deliver(str(extract_date), customers=customers).sources,
            extract_date,
            CUSTOMERS_ONLY,
        )
    assert [
        spark.read.parquet(folder).count()
        for folder in warehouse.table(DIM_CUSTOMER).live_folders()
    ] == [1, 2]
    assert to_sorted_csv_lines(
        warehouse.read(DIM_CUSTOMER).where("is_current"), "customer_city"
    ) == ["itu", "santos"]


def test_missing_source_must_be_explicitly_excluded(spark, warehouse, tmp_path):
    products_df = (
        DataFolder(spark, tmp_path / "shop")
        .deliver(str(DAYS[0]), products="p1,toy")
        .sources["products"]
    )
    products_df.write.parquet(f"{tmp_path}/raw_products.parquet")
    sources = Sources.read(spark, str(tmp_path))
    steps = {DIM_PRODUCT: loader.STAR_STEPS[DIM_PRODUCT]}
    with pytest.raises(AnalysisException, match="raw_categories"):
        loader.full_load(warehouse, sources, Batch.of_extract(DAYS[0]), steps)
    loader.full_load(
        warehouse, sources.without("categories"), Batch.of_extract(DAYS[0]), steps
    )
    assert to_sorted_csv_lines(warehouse.read(DIM_PRODUCT), "product_category") == [
        "toy"
    ]


def test_strict_load_validates_against_stored_rows(spark, warehouse, tmp_path):
    def create_second_extract(name, **csv_by_source):
        return DataFolder(spark, tmp_path / name).deliver(str(DAYS[1]), **csv_by_source)

    steps = loader.STAR_STEPS | loader.GROWING_CALENDAR_STEPS
    initial_csv = FIRST_DAY | {"orders": "o1,c1,delivered,2024-03-01"}
    initial_data = DataFolder(spark, tmp_path / "first").deliver(
        str(DAYS[0]), **initial_csv
    )
    loader.load_extract(warehouse, initial_data.sources, DAYS[0], steps, strict=True)
    assert warehouse.read(FACT_ORDERS).count() == 2

    late_seller_data = create_second_extract(
        "early",
        orders="o20,c1,delivered,2024-03-01",
        order_items="o20,1,p1,s2,1 \n o20,2,p1,s1,1",
    )
    with pytest.raises(ConstraintViolation, match="fact_orders has unknown_seller: 1$"):
        loader.load_extract(
            warehouse,
            late_seller_data.deliver(str(DAYS[2]), sellers="s2").sources,
            DAYS[1],
            strict=True,
        )
    with pytest.raises(ConstraintViolation, match="conflicting_address: 1"):
        loader.load_extract(
            warehouse,
            create_second_extract("moved", sellers="s1,1,itu,SP").sources,
            DAYS[1],
            strict=True,
        )


def test_loads_staging_tables_from_database(spark, warehouse, tmp_path):
    database = Database("jdbc:derby:memory:staged;create=true")
    shop = DataFolder(spark, tmp_path / "shop").deliver(str(DAYS[0]), **FIRST_DAY)
    for source, columns in SOURCE_COLUMNS.items():
        database.replace(
            shop.sources[source].select(*columns).drop("review_comment_message"),
            f"stage.{source}",
        )
    loader.full_load(
        warehouse,
        Sources.from_database(spark, database, DAYS[0], "stage."),
        Batch.of_extract(DAYS[0]),
    )
    totals_df = warehouse.read(FACT_ORDERS).selectExpr(
        "count(*)", "sum(price)", "sum(review_score)"
    )
    assert to_sorted_csv_lines(totals_df) == ["8,390.00,15"]
