"""Helpers for building small synthetic corpora and reading the test tables."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
# Names that the operators use for their intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "_spare_0",
    "_SPARE_1",
    "pos",
    "col",
    "size",
    "item",
    "label",
    "text_hash",
    "original",
    "a.b c",
)


def create_df(spark, rows, schema=DOCUMENT_SCHEMA, num_partitions=2):
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(num_partitions)


def with_conflicting_columns(df, *extra_names):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*INTERNAL_COLUMN_NAMES, *extra_names))
    )


def to_multiset(df, *columns):
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def read_table_rows(data_dir, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def generate_text(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    )
