"""Helpers for adding result columns to a DataFrame without colliding with its other columns."""

import functools
import operator
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(text: str) -> Column:
    """Cast a column to string, converting nulls to empty strings and replacing invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col(text).cast("string"), F.lit("")))


def text_hash(text: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text).cast("string"), F.lit("")))


def document_key(doc_id: str, text: str) -> dict[str, Column]:
    """Return a composite join key that identifies a document even if ids are null or shared by different texts."""
    return {"doc_id": F.col(doc_id).cast("long"), "text_hash": text_hash(text)}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that doesn't exist in `df`."""
    existing = {name.lower() for name in df.columns}
    return next(
        name
        for index in range(len(existing) + 1)
        if (name := f"_spare_{index}") not in existing
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = unused_column_name(df)
    with_struct = df.withColumn(temp_col, struct_col)
    fields = with_struct.schema[temp_col].dataType.names
    return (
        with_struct.drop(*fields)
        .withColumns({name: F.col(temp_col)[name] for name in fields})
        .drop(temp_col)
    )


def with_lookup(
    df: DataFrame,
    join_keys: Mapping[str, Column],
    lookup_df: DataFrame,
    transform: Callable[[DataFrame, Column], DataFrame],
    *,
    known_small: bool = False,
) -> DataFrame:
    """Left join `df` to `lookup_df` and call `transform` with the result and the match struct (null if unmatched).

    `join_keys` maps each key column of the lookup table to an expression on `df`. The join is null-safe and never
    sorts. It has its own shuffles, so adaptive query execution can split skewed keys. Set `known_small` to
    broadcast the lookup table instead.
    """
    temp_col = unused_column_name(df)
    match = F.col(temp_col)
    condition = functools.reduce(
        operator.and_,
        (value.eqNullSafe(match[name]) for name, value in join_keys.items()),
    )
    entries = lookup_df.select(F.struct("*").alias(temp_col)).hint(
        "broadcast" if known_small else "shuffle_hash"
    )
    return transform(df.join(entries, condition, "left"), match).drop(temp_col)
