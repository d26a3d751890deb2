"""Tests for warehouse loads, using a small shop dataset with hand-calculated expected results."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starmart.batch import Batch
from starmart.operators.constraints import ConstraintViolation
from starmart.plans import audit, loader, maintenance, status_changes
from starmart.plans.dimension_loads import refresh_geography
from starmart.plans.intake import Intake
from starmart.plans.sales import sales_from_warehouse
from starmart.plans.warehouse import Warehouse
from starmart.quality import gate
from starmart.quality.stored import count_constraint_violations
from starmart.schemas import (
    AUDIT_LOG,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_ORDERS,
    FACT_RETURNS,
    MONTHLY_REFRESHES,
    MONTHLY_SUMMARY,
    REJECTED_LINES,
    REJECTED_SELLERS,
    REJECTED_UPDATES,
    SOURCE_COLUMNS,
    PENDING_ITEMS,
)
from starmart.sources.extracts import Sources, read_input
from starmart.sources.literals import create_literal_df
from starmart.sources.table import Table
from tests.building import (
    FIRST_DAY,
    SECOND_DAY,
    DataFolder,
    to_csv_lines,
    to_sorted_csv_lines,
)

DAY_1 = date(2025, 1, 15)
DAY_2 = date(2025, 1, 16)
DAY_3 = date(2025, 1, 17)
THIRD_DAY = {
    "customers": "c9,20000,rio de janeiro,RJ \n c2,20000,macae,RJ \n c2,20000,buzios,RJ",
    "sellers": "s2,20000,rio de janeiro,RJ \n s1,13023,sumare,SP",
    "orders": "o10,c2,canceled,2017-03-01 10:00:00,,",
    "order_items": "o10,1,p2,s2,5.00,1.00 \n o1,1,p1,s1,999.00,10.00",
    "payments": "o10,wallet,1,6.00 \n o2,boleto,1,1.00",
}
ALL_STEPS = loader.STAR_STEPS | loader.RETURNS_STEPS | loader.SUMMARY_STEPS


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = DataFolder(spark, tmp_path_factory.mktemp("shop"))
    return (
        folder.deliver(str(DAY_1), **FIRST_DAY)
        .deliver(str(DAY_2), **SECOND_DAY)
        .deliver(str(DAY_3), **THIRD_DAY)
    )


@pytest.fixture(scope="module")
def after(spark, shop, tmp_path_factory):
    """Return a warehouse snapshot after each nightly load, keyed by extract date. Tests must not modify these."""
    snapshots = {}
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("nightly")))
    for extract_date in (DAY_1, DAY_2, DAY_3):
        loader.load_extract(warehouse, shop.sources, extract_date, ALL_STEPS)
        snapshots[extract_date] = copy_warehouse(
            warehouse, tmp_path_factory.mktemp("after")
        )
    return snapshots


def copy_warehouse(warehouse, target_dir):
    return Warehouse(
        warehouse.spark, shutil.copytree(warehouse.root, str(target_dir / "copy"))
    )


def snapshot_warehouse(warehouse):
    """Return the table contents and active loads that should match between warehouses with the same batches."""
    tables = {
        spec.name: to_sorted_csv_lines(
            warehouse.read_stored(spec).drop("order_key", "return_key")
        )
        for spec in (*ALL_STEPS, MONTHLY_REFRESHES, REJECTED_LINES, REJECTED_SELLERS)
    }
    return tables | {"loads": to_sorted_csv_lines(audit.get_active_loads(warehouse))}


def test_date_dimension(after):
    dates_df = after[DAY_1].read(DIM_DATE)
    assert to_csv_lines(
        dates_df.selectExpr("count(*)", "count_if(is_weekend)", "count_if(is_holiday)")
    ) == ["2192,626,0"]
    assert to_csv_lines(
        dates_df.where("date_key IN (1, 366, 425, 1461, 2192)").orderBy("date_key")
    ) == [
        "1,2015-01-01,3,Thursday,1,1,1,1,January,1,2015,False,False",
        "366,2016-01-01,4,Friday,1,1,53,1,January,1,2016,False,False",
        "425,2016-02-29,0,Monday,29,60,9,2,February,1,2016,False,False",
        "1461,2018-12-31,0,Monday,31,365,1,12,December,4,2018,False,False",
        "2192,2020-12-31,3,Thursday,31,366,53,12,December,4,2020,False,False",
    ]


def test_initial_load(after):
    warehouse = after[DAY_1]
    customers = to_sorted_csv_lines(
        warehouse.read(DIM_CUSTOMER).drop("effective_date", "expiry_date")
    )
    assert (
        customers[0]
        == "1,c1,sao paulo,SP,1001,-23.550000,-46.600000,True,8434e72ebf5de20657d683d3e6106605"
    )
    assert customers[2].startswith("3,c3,,SP,99999,,,True")
    hashes = to_sorted_csv_lines(warehouse.read(DIM_PRODUCT), "product_id", "row_hash")
    assert hashes[2] == "p3,d41d8cd98f00b204e9800998ecf8427e"
    sales_df = sales_from_warehouse(warehouse)(
        "order_id",
        "payment_value",
        "payment_type",
        "payment_installments",
        "review_score",
    )
    assert to_sorted_csv_lines(sales_df)[:3] == [
        "o1,165.00,voucher,3,5",
        "o1,165.00,voucher,3,5",
        "o2,88.00,boleto,1,3",
    ]
    assert to_sorted_csv_lines(
        warehouse.read(REJECTED_LINES), "order_id", "reason", "fatal"
    ) == ["o6,unknown_customer,False"]
    assert to_csv_lines(warehouse.read(FACT_RETURNS)) == [
        "1,o5,2,1,,60.00,1,customer_request,2025-01-15 00:00:00"
    ]


def test_pending_line_loads_when_customer_arrives_and_existing_facts_are_unchanged(
    after,
):
    facts_df = after[DAY_3].read(FACT_ORDERS)
    new_facts_df = facts_df.exceptAll(after[DAY_1].read(FACT_ORDERS))
    assert to_sorted_csv_lines(new_facts_df, "order_id", "price") == [
        "o10,5.00",
        "o6,70.00",
    ]
    assert facts_df.count() == 10
    assert (
        count_constraint_violations(after[DAY_3]).where("violations > 0").collect()
        == []
    )


def test_nightly_load_needs_only_new_items_and_cleans_up_checkpoints(
    spark, after, shop, tmp_path
):
    warehouse = copy_warehouse(after[DAY_2], tmp_path)
    pending_items = to_sorted_csv_lines(
        warehouse.read(PENDING_ITEMS), "order_id", "settled_through"
    )
    assert pending_items == ["o6,2025-01-15", "o6,2025-01-16"]
    source_dfs = {name: shop.sources[name] for name in SOURCE_COLUMNS}
    source_dfs["order_items"] = source_dfs["order_items"].where(
        F.col("extract_date") == DAY_3
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/*"))

    loader.load_extract(warehouse, Sources.of(spark, source_dfs), DAY_3, ALL_STEPS)
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(after[DAY_3])
    assert set(checkpoint_dir.glob("*/*")) == checkpoints_before


def test_summary_rewrites_only_affected_months(after):
    summary_df = after[DAY_3].read(MONTHLY_SUMMARY)
    assert to_sorted_csv_lines(
        summary_df.withColumn(
            "write", F.regexp_extract(F.input_file_name(), r"write=0*(\d+)", 1)
        )
    ) == [
        "2017-01-01,3,230.00,2,1",
        "2017-02-01,4,130.00,4,3",
    ]


def test_catch_up_matches_nightly_loads(after, shop, tmp_path):
    warehouse = copy_warehouse(after[DAY_1], tmp_path)
    loader.catch_up(warehouse, shop.sources, steps=ALL_STEPS)
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(after[DAY_3])
    catch_up_log, nightly_log = (
        to_sorted_csv_lines(wh.read(AUDIT_LOG).drop("log_id"))
        for wh in (warehouse, after[DAY_3])
    )
    assert catch_up_log == nightly_log


def test_catch_up_resumes_after_full_load(spark, after, shop, warehouse, tmp_path):
    initial_data = DataFolder(spark, tmp_path / "first").deliver(
        str(DAY_1), **FIRST_DAY
    )
    loader.full_load(warehouse, initial_data.sources, Batch(datetime(2025, 1, 15, 9)))
    loader.catch_up(warehouse, shop.sources, since=DAY_2)
    actual_df, expected_df = (wh.read(FACT_ORDERS) for wh in (warehouse, after[DAY_3]))
    ignored_columns = ("order_key", "etl_loaded_at", "etl_batch_id")
    assert to_sorted_csv_lines(actual_df.drop(*ignored_columns)) == to_sorted_csv_lines(
        expected_df.drop(*ignored_columns)
    )


def test_rerunning_completed_batch_writes_nothing(after, shop, tmp_path):
    warehouse = copy_warehouse(after[DAY_3], tmp_path)
    files_before = set(tmp_path.rglob("*"))
    loader.load_extract(warehouse, shop.sources, DAY_2, ALL_STEPS)
    loader.catch_up(warehouse, shop.sources, steps=ALL_STEPS)
    assert set(tmp_path.rglob("*")) == files_before


def test_rejects_out_of_order_batch(after, shop):
    with pytest.raises(loader.OutOfOrderBatchError):
        loader.load_extract(after[DAY_2], shop.sources, date(2025, 1, 1))


def test_retry_after_unlogged_writes_does_not_duplicate_rows(after, shop, tmp_path):
    warehouse = copy_warehouse(after[DAY_2], tmp_path)
    for step in ALL_STEPS.values():
        step(warehouse, Intake.extracts(shop.sources, [DAY_3]))
    loader.load_extract(warehouse, shop.sources, DAY_3, ALL_STEPS)
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(after[DAY_3])
    assert to_sorted_csv_lines(warehouse.read(AUDIT_LOG)) == to_sorted_csv_lines(
        after[DAY_3].read(AUDIT_LOG)
    )


def test_dimension_failure_is_logged_and_blocks_fact_load(after, shop, tmp_path):
    def failing_step(warehouse, intake):
        raise OSError("disk full")

    warehouse = copy_warehouse(after[DAY_2], tmp_path)
    with pytest.raises(OSError):
        loader.load_extract(
            warehouse, shop.sources, DAY_3, ALL_STEPS | {DIM_CUSTOMER: failing_step}
        )
    failures_df = warehouse.read(AUDIT_LOG).where("status = 'failed'")
    assert to_sorted_csv_lines(failures_df, "table_name", "notes") == [
        "dw.dim_customer,OSError: disk full"
    ]
    assert warehouse.read(FACT_ORDERS).count() == 8

    loader.load_extract(warehouse, shop.sources, DAY_3, ALL_STEPS)
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(after[DAY_3])


def test_batch_can_be_rolled_back_and_reloaded_after_compaction(after, shop, tmp_path):
    warehouse = copy_warehouse(after[DAY_3], tmp_path)
    maintenance.compact_facts(warehouse)
    assert to_sorted_csv_lines(warehouse.read(FACT_ORDERS)) == to_sorted_csv_lines(
        after[DAY_3].read(FACT_ORDERS)
    )
    assert all(
        "/purchase_month=2017-" in path
        for path in warehouse.read(FACT_ORDERS).inputFiles()
    )

    assert maintenance.roll_back(warehouse) == Batch.of_extract(DAY_3)
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(after[DAY_2])
    loader.catch_up(warehouse, shop.sources, steps=ALL_STEPS)
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(after[DAY_3])


def test_only_latest_batch_can_be_rolled_back(after):
    with pytest.raises(ValueError):
        maintenance.roll_back(after[DAY_2], Batch.of_extract(DAY_1))


def test_compaction_with_data_loss_is_not_committed(after, tmp_path, monkeypatch):
    warehouse = copy_warehouse(after[DAY_1], tmp_path)
    original_draft = Table.draft
    monkeypatch.setattr(
        Table,
        "draft",
        lambda table, df, folders_by: original_draft(table, df.limit(7), folders_by),
    )
    with pytest.raises(maintenance.RewriteMismatchError):
        maintenance.compact_facts(warehouse)
    assert warehouse.read(FACT_ORDERS).count() == 8


def test_status_merge_preserves_surrogate_keys_and_ignores_stale_updates(
    spark, after, tmp_path
):
    warehouse = copy_warehouse(after[DAY_1], tmp_path)

    def merge_updates(hour, updates):
        feed = DataFolder(spark, tmp_path / f"feed{hour}").deliver(
            str(DAY_1), order_updates=updates
        )
        batch = Batch(datetime(2025, 1, 15, hour))
        status_changes.merge_order_updates(
            warehouse, read_input(spark, feed.path, "raw_order_updates"), batch
        )

    latest_updates = "o9,delivered,2017-02-27 09:00,2017-02-27 10:00 \n o404,shipped,,2017-02-27 10:00 \n o1,,,2017-03-01 00:00"
    merge_updates(1, latest_updates)
    rejected_updates = to_sorted_csv_lines(
        warehouse.read(REJECTED_UPDATES), "order_id", "reason"
    )
    assert rejected_updates == ["o1,incomplete", "o404,unknown_order"]
    rewritten_df = spark.read.parquet(warehouse.table(FACT_ORDERS).live_folders()[0])
    assert to_sorted_csv_lines(rewritten_df.select("purchase_month").distinct()) == [
        "2017-02-01"
    ]
    merge_updates(2, "o9,processing,,2017-02-16 10:00")
    merge_updates(3, latest_updates)

    facts_df = warehouse.read(FACT_ORDERS)
    original_df = after[DAY_1].read(FACT_ORDERS)
    columns = ("order_id", "order_status", "order_delivered_date_key", "delivery_days")
    changed_rows = to_sorted_csv_lines(facts_df.exceptAll(original_df), *columns)
    assert changed_rows == ["o9,delivered,789,2"]
    assert to_sorted_csv_lines(
        facts_df, "order_key", "order_id"
    ) == to_sorted_csv_lines(original_df, "order_key", "order_id")
    merge_log_df = (
        warehouse.read(AUDIT_LOG).where("status = 'merged'").orderBy("log_id")
    )
    assert to_csv_lines(merge_log_df.select("rows_updated", "rows_skipped")) == [
        "1,2",
        "0,0",
        "0,2",
    ]


def test_returns_and_monthly_summary_reflect_late_cancellations_and_reinstatements(
    spark, after, tmp_path
):
    warehouse = copy_warehouse(after[DAY_1], tmp_path)
    batch = Batch.of_extract(DAY_2)

    def merge_and_get_returns(feed_name, updates):
        feed = DataFolder(spark, tmp_path / feed_name).deliver(
            str(DAY_2), order_updates=updates
        )
        status_changes.merge_order_updates(
            warehouse, read_input(spark, feed.path, "raw_order_updates"), batch
        )
        status_changes.sync_returns(warehouse, batch)
        return to_sorted_csv_lines(
            warehouse.read(FACT_RETURNS), "return_key", "order_id", "cancel_date_key"
        )

    assert merge_and_get_returns("cancel", "o9,canceled,,2017-02-27 10:00") == [
        "1,o5,",
        "2,o9,789",
    ]
    assert merge_and_get_returns("revive", "o5,shipped,,2017-02-28 10:00") == [
        "2,o9,789"
    ]
    assert to_sorted_csv_lines(warehouse.read(MONTHLY_SUMMARY)) == [
        "2017-01-01,3,230.00,2",
        "2017-02-01,3,110.00,3",
    ]


@pytest.mark.parametrize(
    ("bad_rows", "fault"),
    [
        ({"sellers": "s1,13023,sumare,SP"}, "conflicting_address: 1"),
        ({"order_items": "o1,3,p1,s404,1.00,0.00"}, "unknown_seller: 1"),
        ({"order_items": "o1,3,p1,s1,,0.00"}, "null_price: 1"),
        ({"orders": "o1,c1,delivered,2021-01-01 00:00:00,,"}, "purchase_date: 2"),
        ({"customers": "c5,1,somewhere,ABC"}, "oversized_customer_state: 1"),
    ],
)
def test_strict_load_rejects_batch_with_one_invalid_row(
    spark, warehouse, tmp_path, bad_rows, fault
):
    data = (
        DataFolder(spark, tmp_path / "data")
        .deliver(str(DAY_1), **FIRST_DAY)
        .deliver(str(DAY_1), **bad_rows)
    )
    with pytest.raises(ConstraintViolation, match=fault):
        loader.full_load(warehouse, data.sources, Batch.of_extract(DAY_1), strict=True)
    assert to_sorted_csv_lines(warehouse.read(AUDIT_LOG), "status", "notes") == [
        f"failed,{fault}"
    ]
    assert warehouse.read(DIM_SELLER).isEmpty()


def test_strict_load_drops_lines_with_unknown_customers(shop, warehouse):
    loader.load_extract(warehouse, shop.sources, DAY_1, strict=True)
    assert warehouse.read(FACT_ORDERS).count() == 8


def test_quality_gate_blocks_all_rows_of_failed_extract(shop, warehouse):
    gate.release_passing_extracts(warehouse, shop.sources)
    assert to_sorted_csv_lines(
        gate.released_table(warehouse, DIM_SELLER).read(), "seller_id", "seller_city"
    ) == ["s1,campinas"]
    failures_df = warehouse.read(AUDIT_LOG).where("status = 'failed'")
    assert to_sorted_csv_lines(failures_df, "batch_id", "notes") == [
        "batch_20250117_0000,conflicting_address: 1"
    ]
    assert audit.get_latest_batch(warehouse) is None


def test_same_day_loads_keep_both_scd2_versions(spark, warehouse, tmp_path):
    for hour, city in ((9, "santos"), (17, "guaruja")):
        data = DataFolder(spark, tmp_path / city).deliver(
            str(DAY_1), customers=f"c1,11000,{city},SP"
        )
        steps = {DIM_CUSTOMER: loader.STAR_STEPS[DIM_CUSTOMER]}
        loader.full_load(
            warehouse, data.sources, Batch(datetime(2025, 1, 15, hour)), steps
        )
    columns = ("customer_city", "effective_date", "expiry_date")
    assert to_sorted_csv_lines(warehouse.read(DIM_CUSTOMER), *columns) == [
        "guaruja,2025-01-15,9999-12-31",
        "santos,2025-01-15,2025-01-14",
    ]
    maintenance.roll_back(warehouse)
    assert to_sorted_csv_lines(warehouse.read(DIM_CUSTOMER), *columns) == [
        "santos,2025-01-15,9999-12-31"
    ]


def test_geography_refresh_preserves_surrogate_keys(spark, warehouse, tmp_path):
    data = DataFolder(spark, tmp_path / "data").deliver(
        str(DAY_1), customers="c1,500,santos,SP"
    )
    refresh_geography(warehouse, data.sources)
    refresh_geography(
        warehouse,
        data.deliver(str(DAY_2), sellers="s1,100,itu,SP \n s2,500,Santos,SP").sources,
    )
    assert to_sorted_csv_lines(warehouse.read(DIM_GEOGRAPHY)) == [
        "1,500,Santos,SP,2,,",
        "2,100,itu,SP,1,,",
    ]


def test_append_applies_defaults_only_to_omitted_columns(spark, warehouse):
    schema = {
        "rows_inserted": "int",
        "table_name": "string",
        "extra": "int",
        "batch_id": "string",
        "log_id": "int",
    }
    input_df = create_literal_df(spark, [(None, "t", 5, "b", 1)], schema)
    batch = Batch.of_extract(DAY_1)
    warehouse.append(AUDIT_LOG, input_df, batch)
    with pytest.raises(ConstraintViolation, match="table_name is omitted"):
        warehouse.append(AUDIT_LOG, input_df.drop("table_name"), batch)
    with pytest.raises(ConstraintViolation, match="repeated log_id"):
        warehouse.append(AUDIT_LOG, input_df, batch)
    assert to_csv_lines(warehouse.read(AUDIT_LOG)) == [
        "1,b,t,,0,0,success,2025-01-15 00:00:00,"
    ]


def test_counts_constraint_violations_in_stored_tables(spark, warehouse):
    # Deliberately invalid rows.
    invalid_df = create_literal_df(
        spark,
        [(1, "x" * 51, 7), (1, None, None)],
        {"return_key": "int", "order_id": "string", "product_key": "int"},
    )
    warehouse.replace(FACT_RETURNS, invalid_df, Batch.of_extract(DAY_1))
    assert to_sorted_csv_lines(
        count_constraint_violations(warehouse, [FACT_RETURNS])
        .where("violations > 0")
        .drop("table_name")
    ) == [
        "order_id,length,1",
        "order_id,required,1",
        "product_key,foreign_key,1",
        "return_key,unique,1",
    ]


def test_audit_log_compaction_preserves_rows(warehouse):
    for index in range(33):
        audit.append_entries(
            warehouse, [audit.AuditEntry(Batch.of_extract(DAY_1), f"table_{index}")]
        )
    assert [
        row.log_id for row in warehouse.read(AUDIT_LOG).orderBy("log_id").collect()
    ] == list(range(1, 34))
    assert len(warehouse.table(AUDIT_LOG).live_folders()) < 5
