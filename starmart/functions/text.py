"""Strict string parsing and dimension row hashing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent null in source files.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def normalize_nulls(text: Column) -> Column:
    return F.when(~text.isin(*NULL_MARKERS), text)


def is_number(text: Column) -> Column:
    """Return whether the entire string is numeric: digits with an optional sign, decimal point and exponent."""
    return text.rlike(_NUMBER_PATTERN)


def parse(text: Column, data_type: str) -> Column:
    """Parse a string column as `data_type`, returning null for malformed or out-of-range values.

    A plain cast is too lenient for validation: it trims whitespace and accepts ``1.5f``, ``Infinity`` or a bare year.
    """
    if data_type == "string":
        return text
    if data_type in ("smallint", "int", "bigint"):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if data_type == "timestamp_ntz":
        return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(data_type))
    magnitude = F.abs(text.try_cast("double"))
    if data_type == "double":
        return F.when(
            is_number(text) & (magnitude < float("inf")), text.try_cast(data_type)
        )
    if data_type.startswith("decimal"):
        # Check the magnitude first so the decimal cast never expands an exponent like 1e-999999999.
        value = F.when(magnitude < 1e-40, F.lit(0).cast(data_type)).when(
            magnitude < 1e40, text.try_cast(data_type)
        )
        return F.when(is_number(text), value)
    raise ValueError(f"no reader for values of type {data_type}")


def row_hash(columns: Sequence[str]) -> Column:
    """Return the MD5 hash of the columns concatenated as strings, with no separator and nulls treated as empty."""
    return F.md5(
        F.concat_ws("", *(F.col(col_name).cast("string") for col_name in columns))
    )


def quoted_col(col_name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + col_name.replace("`", "``") + "`")
