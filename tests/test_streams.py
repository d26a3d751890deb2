"""Tests that streams fed in batches match an uninterrupted run after failing between a write and its commit."""

import gzip
import itertools
import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starmart.jobs import streams
from starmart.jobs.cross_checks import load_cross_check_queries
from starmart.plans.maintenance import roll_back
from starmart.plans.warehouse import Warehouse
from starmart.schemas import INPUT_TABLES, REJECTED_CUSTOMERS
from starmart.streaming import live_tables, loads, runner, state
from tests.building import DataFolder, to_sorted_csv_lines
from tests.comparing import assert_matches_sql

CROSS_CHECK_SQL = load_cross_check_queries()


@pytest.fixture
def stop_once(monkeypatch):
    """Make the next stream fail right after it writes its second micro-batch."""
    call_counter = itertools.count(1)

    def start_with_failure(stream, checkpoint, write_batch, *options):
        def write_and_fail_once(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if next(call_counter) == 2:
                raise RuntimeError("stopped for the test")

        return runner.start(stream, checkpoint, write_and_fail_once, *options)

    monkeypatch.setattr(live_tables, "start", start_with_failure)
    monkeypatch.setattr(loads, "start", start_with_failure)


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def split_into_interleaved_batches(rows):
    random.Random(2).shuffle(rows)
    return [rows[0::3], rows[1::3], rows[2::3]]


def split_into_date_batches(rows):
    dates = sorted({row["extract_date"] for row in rows})
    return [
        [row for row in rows if row["extract_date"] in batch_dates]
        for batch_dates in (dates[:1], dates[1:4], dates[4:])
    ]


def run_in_batches(spark, job_name, data_dir, tmp_path, batches_by_table):
    data = DataFolder(spark, tmp_path / "data")
    for table in INPUT_TABLES.keys() - batches_by_table.keys():
        data.add_rows(table, read_table_rows(data_dir, table))
    job = getattr(streams, job_name)
    output_dir = str(tmp_path / "place")
    failure_count = 0
    for batch in zip(*batches_by_table.values()):
        for table, rows in zip(batches_by_table, batch):
            data.add_rows(table, rows)
        try:
            result_df = job(spark, data.path, output_dir)
        except StreamingQueryException as error:
            assert "stopped for the test" in str(error)
            failure_count += 1
            result_df = job(spark, data.path, output_dir)
    assert failure_count == 1
    assert_matches_sql(result_df, CROSS_CHECK_SQL[job_name], data_dir)
    return output_dir


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_daily_revenue", "raw_orders"),
        ("stream_order_status", "raw_order_updates"),
        ("stream_distinct_lines", "raw_order_items"),
    ],
)
def test_handles_out_of_order_and_duplicate_rows(
    spark, tiny_dir, tmp_path, stop_once, name, table
):
    first, second, third = split_into_interleaved_batches(
        read_table_rows(tiny_dir, table)
    )
    run_in_batches(
        spark,
        name,
        tiny_dir,
        tmp_path,
        {table: [first, second, third + first + second]},
    )


def test_handles_late_arriving_payments(spark, tiny_dir, tmp_path, stop_once):
    first, second, third = split_into_date_batches(
        read_table_rows(tiny_dir, "raw_payments")
    )
    batches_by_table = {
        "raw_orders": split_into_date_batches(read_table_rows(tiny_dir, "raw_orders")),
        "raw_payments": [[], first, second + third],
    }
    run_in_batches(spark, "stream_order_payments", tiny_dir, tmp_path, batches_by_table)


def test_payment_matches_within_100_days_before_or_after_order(
    spark, tmp_path, configure
):
    configure({"spark.sql.session.timeZone": "America/Sao_Paulo"})
    data = DataFolder(spark, tmp_path).deliver(
        "2018-01-01", orders="o1,c1,created \n o2,c1,created"
    )
    for extract_date, order_id in (
        ("2017-09-22", "o2"),
        ("2017-09-23", "o1"),
        ("2018-04-11", "o1"),
        ("2018-04-12", "o2"),
    ):
        data.deliver(extract_date, payments=f"{order_id},voucher,1,5.00")
    matches_df = streams.stream_order_payments(spark, data.path)
    assert to_sorted_csv_lines(matches_df, "order_id", "payment_extract") == [
        "o1,2017-09-23",
        "o1,2018-04-11",
        "o2,",
    ]


def test_stream_resumes_after_compaction(spark, tmp_path):
    data = DataFolder(spark, tmp_path / "data")
    output_dir = str(tmp_path / "place")
    data.deliver(
        "2018-01-01",
        orders="o1,c1,created \n o2,c1,created",
        payments="o3,voucher,1,5.00",
    )
    streams.stream_order_payments(spark, data.path, output_dir)
    live_tables.PaymentMatches(spark, output_dir).compact()
    data.deliver("2018-01-02", orders="o3,c1,created", payments="o1,voucher,1,7.00")
    matches_df = streams.stream_order_payments(spark, data.path, output_dir)
    assert to_sorted_csv_lines(matches_df, "order_id", "payment_value") == [
        "o1,7.00",
        "o2,",
        "o3,5.00",
    ]


def test_quarantines_late_file_for_merged_extract_but_not_duplicates(spark, tmp_path):
    data = DataFolder(spark, tmp_path / "data").deliver("2018-01-01", customers="c1")
    output_dir = str(tmp_path / "place")
    streams.stream_customer_history(spark, data.path, output_dir)
    data.add_rows("raw_customers", read_table_rows(data.path, "raw_customers"))
    streams.stream_customer_history(
        spark, data.deliver("2018-01-01", customers="c2").path, output_dir
    )
    assert to_sorted_csv_lines(
        Warehouse(spark, output_dir).read(REJECTED_CUSTOMERS), "member_id", "reason"
    ) == ["c2,extract_closed"]


def corrupt_files_without_order(folder, order_id):
    """Corrupt every Parquet file that does not contain the given order, so that reading any of them fails."""
    files = Path(folder).rglob("*.parquet")
    unrelated_files = [
        file
        for file in files
        if order_id not in pq.read_table(file)["order_id"].to_pylist()
    ]
    assert unrelated_files
    for file in unrelated_files:
        file.write_bytes(b"not to be read")


def test_status_update_reads_only_matching_bucket_and_months(
    spark, tmp_path, monkeypatch
):
    data = DataFolder(spark, tmp_path / "data")
    output_dir = str(tmp_path / "place")
    monkeypatch.setattr(state, "MAX_JOURNAL_FOLDERS", 1)
    for updates in (
        "\n".join(f"o{n},created,,2018-0{n}-01" for n in range(1, 9)),
        "o1,shipped,,2018-01-02",
    ):
        streams.stream_order_status(
            spark, data.deliver("2018-01-01", order_updates=updates).path, output_dir
        )
    monkeypatch.undo()
    corrupt_files_without_order(output_dir, "o1")
    streams.stream_order_status(
        spark,
        data.deliver("2018-01-01", order_updates="o1,lost,,2019-01-01").path,
        output_dir,
    )
    latest_write_df = spark.read.parquet(
        str(max(Path(output_dir, "orders").glob("write=*")))
    )
    assert to_sorted_csv_lines(
        latest_write_df, "order_id", "order_status", "changes"
    ) == ["o1,lost,3"]


def test_payment_matching_reads_only_dates_within_join_window(spark, tmp_path):
    data = DataFolder(spark, tmp_path / "data")
    output_dir = str(tmp_path / "place")
    data.deliver("2017-01-01", orders="o1,c1,created").deliver(
        "2018-01-01", orders="o2,c1,created"
    )
    streams.stream_order_payments(spark, data.path, output_dir)
    live_tables.PaymentMatches(spark, output_dir).compact()
    corrupt_files_without_order(f"{output_dir}/arrivals", "o2")
    matches_df = streams.stream_order_payments(
        spark, data.deliver("2018-01-02", payments="o2,card,1,7").path, output_dir
    )
    assert to_sorted_csv_lines(matches_df, "order_id", "payment_value") == [
        "o1,",
        "o2,7.00",
    ]


def test_subsequent_order_lookups_read_only_matching_buckets(spark, tmp_path):
    df = spark.range(20).selectExpr("concat('o', id) AS order_id", "id AS price")
    lookup = state.OrderLookup(df, str(tmp_path))
    order_ids_df = df.where("price = 7").select("order_id")
    assert [to_sorted_csv_lines(lookup.of_orders(order_ids_df)) for _ in range(2)] == [
        ["o7,7"]
    ] * 2
    corrupt_files_without_order(tmp_path, "o7")
    assert to_sorted_csv_lines(lookup.of_orders(order_ids_df)) == ["o7,7"]
