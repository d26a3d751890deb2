"""Tests for warehouse corrections: late-arriving payments and reviews, extract backfills, and storage cleanup."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from starmart import cli
from starmart.jobs import DEFAULT_BATCH
from starmart.operators.constraints import ConstraintViolation
from starmart.plans import backfill, loader, maintenance
from starmart.plans.corrections import restate_order_figures
from starmart.plans.sales import sales_from_warehouse
from starmart.plans.warehouse import Warehouse
from starmart.schemas import AUDIT_LOG, DIM_CUSTOMER, FACT_ORDERS, FACT_RETURNS
from starmart.sources.own_writes import tracking_writes
from tests.building import DataFolder, to_sorted_csv_lines

MISSED_DATE = date(2024, 2, 1)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = DataFolder(spark, tmp_path_factory.mktemp("shop"))
    folder.deliver(
        "2024-01-01",
        customers="c1,1,itu \n c2,1,itu \n c3,1,itu",
        products="p1,toy",
        sellers="s1",
        orders="o1,c1,shipped,2018-01-05",
        order_items="o1,1,p1,s1,1",
        payments="o1,card,1,10",
    )
    folder.deliver(str(MISSED_DATE), customers="c1,1,santos \n c2,1,santos")
    return folder.deliver(
        "2024-03-01",
        customers="c1,1,santos \n c2,1,itu \n c2,1,macae",
        orders="o2,c1,canceled,2018-02-05",
        order_items="o2,1,p1,s1,2",
        payments="o1,voucher,3,5 \n o404,card,1,7",
        reviews="o1,4",
    )


@pytest.fixture(scope="module")
def on_time(spark, shop, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("on_time")))
    customers_df = shop.sources["customers"].where(f"extract_date != '{MISSED_DATE}'")
    loader.catch_up(
        warehouse,
        shop.sources.replacing({"customers": customers_df}),
        steps=loader.STAR_STEPS | loader.RETURNS_STEPS,
    )
    return warehouse


@pytest.fixture
def loaded(on_time, tmp_path):
    return Warehouse(
        on_time.spark, str(shutil.copytree(on_time.root, tmp_path / "copy"))
    )


def test_restatement_is_idempotent_and_rewrites_only_affected_partitions(loaded, shop):
    keys_before = to_sorted_csv_lines(
        loaded.read(FACT_ORDERS), "order_key", "customer_key", "etl_batch_id"
    )
    assert restate_order_figures(loaded, shop.sources, DEFAULT_BATCH) == 1
    live_folders = loaded.table(FACT_ORDERS).live_folders()
    cli.main(["restate", shop.path, loaded.root])
    assert loaded.table(FACT_ORDERS).live_folders() == live_folders
    assert to_sorted_csv_lines(
        loaded.read(AUDIT_LOG).where("status = 'merged'"), "rows_updated"
    ) == ["0", "1"]
    columns = (
        "order_id",
        "payment_value",
        "payment_installments",
        "payment_type",
        "review_score",
    )
    assert to_sorted_csv_lines(sales_from_warehouse(loaded)(*columns)) == [
        "o1,15.00,3,voucher,4",
        "o2,,,,",
    ]
    assert (
        to_sorted_csv_lines(
            loaded.read(FACT_ORDERS), "order_key", "customer_key", "etl_batch_id"
        )
        == keys_before
    )
    assert [partition.name for partition in Path(live_folders[0]).glob("*=*")] == [
        "purchase_month=2018-01-01"
    ]


def test_restatement_rejects_unknown_payment_type(spark, loaded, tmp_path):
    unloaded_data = DataFolder(spark, tmp_path / "later").deliver(
        "2024-04-01", payments="o1,pix,1,1"
    )
    with pytest.raises(ConstraintViolation, match="pix"):
        restate_order_figures(loaded, unloaded_data.sources, DEFAULT_BATCH)


def test_backfill_rebuilds_scd2_versions_and_updates_fact_foreign_keys(loaded, shop):
    backfill.splice_extract(loaded, shop.sources, MISSED_DATE, DEFAULT_BATCH)
    columns = (
        "customer_id",
        "version_no",
        "customer_key",
        "customer_city",
        "effective_date",
        "expiry_date",
    )
    assert to_sorted_csv_lines(loaded.read_stored(DIM_CUSTOMER), *columns) == [
        "c1,1,1,itu,2024-01-01,2024-01-31",
        "c1,2,6,santos,2024-02-01,9999-12-31",
        "c2,1,2,itu,2024-01-01,2024-01-31",
        "c2,2,7,santos,2024-02-01,2024-02-29",
        "c2,3,8,itu,2024-03-01,2024-02-29",
        "c2,4,5,macae,2024-03-01,9999-12-31",
        "c3,1,3,itu,2024-01-01,9999-12-31",
    ]
    assert to_sorted_csv_lines(
        loaded.read(FACT_ORDERS), "order_id", "customer_key"
    ) == ["o1,1", "o2,6"]
    assert to_sorted_csv_lines(
        loaded.read(FACT_RETURNS), "order_id", "customer_key"
    ) == ["o2,6"]

    backfilled_specs = (DIM_CUSTOMER, FACT_ORDERS, FACT_RETURNS)
    live_folders = [loaded.table(spec).live_folders() for spec in backfilled_specs]
    cli.main(["backfill", shop.path, loaded.root, str(MISSED_DATE)])
    assert [
        loaded.table(spec).live_folders() for spec in backfilled_specs
    ] == live_folders


def test_backfill_requires_previously_loaded_extracts(spark, loaded, tmp_path):
    incomplete_data = DataFolder(spark, tmp_path / "alone").deliver(
        str(MISSED_DATE), customers="c1,1,santos"
    )
    with pytest.raises(backfill.IncompleteSourcesError, match="c1"):
        backfill.splice_extract(
            loaded, incomplete_data.sources, MISSED_DATE, DEFAULT_BATCH
        )


def test_purge_removes_only_current_run_writes_and_preserves_rows_and_rollback(loaded):
    fact_table = loaded.table(FACT_ORDERS)
    files_before = set(Path(loaded.root).rglob("*"))
    rows_before = to_sorted_csv_lines(fact_table.read())
    with tracking_writes():
        for _ in range(2):
            fact_table.replace(fact_table.read())
        fact_table.draft(fact_table.read())
        purge_result = maintenance.purge(loaded)[FACT_ORDERS.name]
    assert (purge_result.folders_removed, purge_result.folders_left) == (
        2,
        2,
    ) and purge_result.bytes_freed > 0
    assert files_before <= set(Path(loaded.root).rglob("*"))
    assert (
        to_sorted_csv_lines(fact_table.read()) == rows_before
        and fact_table.unfinished() == []
    )
    maintenance.roll_back(loaded)
    assert to_sorted_csv_lines(fact_table.read(), "order_id") == ["o1"]
