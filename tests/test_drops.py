"""Tests for daily drop loads, file reconciliation, and database round trips."""

import hashlib
import shutil
from collections import defaultdict
from datetime import date, datetime

import pytest

from starmart import cli
from starmart.jobs import DEFAULT_BATCH
from starmart.plans import loader
from starmart.plans.daily_drops import load_daily_drop
from starmart.schemas import AUDIT_LOG, FACT_ORDERS
from starmart.sources.jdbc import Database
from tests import plain_csv
from tests.building import DataFolder, to_sorted_csv_lines
from tests.test_staging import iter_accepted_records
from tests.test_successive_loads import write_csv_folder


def build_parsed_folder(
    spark, data_dir, path, get_extract_date=lambda file_id: DEFAULT_BATCH.load_date
):
    """Parse the archived files without Spark, write the valid records as raw tables, and return the folder path."""
    rows_by_table = defaultdict(list)
    output_folder = DataFolder(spark, path)
    for row_id, (file_id, _, source, header, fields) in enumerate(
        iter_accepted_records(data_dir)
    ):
        if not plain_csv.find_validation_error(source, header, fields):
            row = plain_csv.parse_record(source, header, fields)
            rows_by_table[f"raw_{source}"].append(
                {**row, "row_id": row_id, "extract_date": get_extract_date(file_id)}
            )
    for table, rows in rows_by_table.items():
        output_folder.add_rows(table, rows)
    return output_folder.path


def test_line_item_loads_when_dependencies_arrive_and_drops_are_idempotent(
    spark, tmp_path
):
    root = tmp_path / "warehouse"
    first_drop = write_csv_folder(
        tmp_path / "1",
        products="p1",
        sellers="s1",
        order_items="o1,1,p1,s1,1",
        payments="o1,card,1,5",
    )
    second_drop = write_csv_folder(
        tmp_path / "2",
        customers="c1",
        orders="o1,c1,,2018-01-01 10:00:00",
        payments="o1,card,1,5",
    )
    load_daily_drop(spark, first_drop, str(root), datetime(2025, 1, 15, 9))
    warehouse = load_daily_drop(spark, second_drop, str(root), datetime(2025, 1, 16, 9))
    assert to_sorted_csv_lines(
        warehouse.read_stored(FACT_ORDERS), "load_date", "payment_value"
    ) == ["2025-01-16,10.00"]

    files_before = set(root.rglob("*"))
    other_drop = write_csv_folder(tmp_path / "other", customers="c2")
    cli.main(
        [
            "load-drop",
            str(shutil.copytree(second_drop, tmp_path / "resent")),
            str(root),
            "--load-time",
            "2025-01-17",
        ]
    )
    with pytest.raises(loader.BatchIdConflictError):
        load_daily_drop(spark, other_drop, str(root), datetime(2025, 1, 16, 9))
    with pytest.raises(loader.OutOfOrderBatchError):
        load_daily_drop(spark, other_drop, str(root), datetime(2025, 1, 14, 9))
    assert set(root.rglob("*")) == files_before


def test_staging_and_reconciliation_are_idempotent(spark, tmp_path):
    drop_dir = write_csv_folder(tmp_path / "drop", sellers="s1 \n S1")
    staging_dir = f"{tmp_path}/area"
    database = Database.in_process()
    for attempt in range(2):
        cli.main(
            [
                "stage-database",
                drop_dir,
                staging_dir,
                database.url,
                "--load-time",
                "2025-01-15",
            ]
        )
        cli.main(
            [
                "--output",
                f"{tmp_path}/{attempt}",
                "account",
                drop_dir,
                staging_dir,
                "--load-time",
                "2025-01-15",
            ]
        )
    assert to_sorted_csv_lines(
        database.read(spark, "sellers"), "etl_row_no", "seller_id"
    ) == ["1,s1", "2,S1"]
    assert database.read(spark, "orders").isEmpty()
    assert to_sorted_csv_lines(
        spark.read.parquet(f"{tmp_path}/1"), "outcome", "records"
    ) == ["staged,2"]


class AuditLogFailingDatabase(Database):
    def append(self, rows, table):
        if table.startswith(AUDIT_LOG.name):
            raise ConnectionError("stopped before the log")
        super().append(rows, table)
