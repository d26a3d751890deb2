"""Build a copy of a data folder with synthetic key skew, nulls, duplicates and edge-case values."""

import random
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq

from starmart.schemas import INPUT_TABLES
from tests.building import DataFolder

NON_NULLABLE_COLUMNS = {
    "extract_date",
    "file_name",
    "source_name",
    "batch_id",
    "run_at",
    "table_name",
}
ROW_ID_COLUMNS = {"row_id", "file_id", "log_id"}
SKEWED_COLUMNS = {
    "raw_orders": ["customer_id"],
    "raw_order_items": ["order_id", "product_id"],
    "raw_payments": ["order_id"],
    "raw_order_updates": ["order_id"],
    "raw_customers": ["customer_id"],
    "raw_products": ["product_id"],
    "raw_sellers": ["seller_id"],
    "raw_geolocation": ["geolocation_zip_code_prefix"],
}
EDGE_CASE_VALUES = {
    "string": [
        "",
        " ",
        "\N{GRINNING FACE}" * 2,
        "\N{FULLWIDTH TILDE}",
        "x" * 101,
        "a,'b`\n",
    ],
    "smallint": [0, -1, -32768, 32767],
    "int": [0, -1],
    "bigint": [0, -5, 12345678901],
    "double": [
        float("nan"),
        float("inf"),
        float("-inf"),
        -0.0,
        0.0,
        1.005,
        999999.995,
        1e12,
    ],
    "decimal(10,2)": [Decimal("0.00"), Decimal("-0.01"), Decimal("99999999.99")],
    "timestamp_ntz": [
        datetime(2014, 12, 31, 23, 59, 59),
        datetime(2015, 1, 1),
        datetime(2020, 12, 31, 23, 59),
        datetime(1500, 3, 1),
    ],
}


def build_messy_folder(spark, data_dir, output_dir, seed):
    rng = random.Random(seed)
    tables = {
        table: pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        for table in INPUT_TABLES
    }
    hot_keys = {
        **tables["raw_geolocation"][0],
        **tables["raw_orders"][0],
        **tables["raw_order_items"][0],
    }
    folder = DataFolder(spark, output_dir)
    for table, rows in tables.items():
        folder.add_rows(table, _corrupt_rows(rng, table, rows, hot_keys))
    return folder


def _corrupt_rows(rng, table, rows, hot_keys):
    extra_rows = [dict(rng.choice(rows)) for _ in range(len(rows) // 10)]
    for column in SKEWED_COLUMNS.get(table, []):
        extra_rows += [
            {**rng.choice(rows), column: hot_keys[column]}
            for _ in range(len(rows) // 2)
        ]
    corrupted_rows = [dict(row) for row in rows] + extra_rows
    for name, data_type in INPUT_TABLES[table].items():
        if name in ROW_ID_COLUMNS:
            for row, row_id in zip(
                corrupted_rows, rng.sample(range(-1000, 10**6), len(corrupted_rows))
            ):
                row[name] = row_id
            continue
        for row in corrupted_rows:
            random_value = rng.random()
            if random_value < 0.03:
                row[name] = rng.choice(rows)[name]
            elif random_value < 0.05 and name not in NON_NULLABLE_COLUMNS:
                row[name] = None
            elif (
                random_value < 0.07
                and name not in NON_NULLABLE_COLUMNS
                and name != "content"
            ):
                row[name] = rng.choice(EDGE_CASE_VALUES[data_type])
    rng.shuffle(corrupted_rows)
    return corrupted_rows
