"""Reference implementation of landing file parsing, using Python's csv module."""

import csv
import io
import math
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from starmart.functions.text import NULL_MARKERS
from starmart.schemas import SOURCE_COLUMNS

csv.field_size_limit(2**30)

NUMBER_PATTERN = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", re.ASCII)


def records(content):
    """Parse CSV content and return the header followed by the non-empty data rows."""
    rows = list(
        csv.reader(
            io.StringIO((content or "").removeprefix("\N{BYTE ORDER MARK}"), newline="")
        )
    )
    return rows[:1] + [row for row in rows[1:] if row]


def read_archived_files(data_dir, source=None):
    """Yield (file ID, source, header, numbered records) for each archived file from a known source."""
    for file in (
        pq.read_table(f"{data_dir}/landing_files.parquet")
        .sort_by("file_id")
        .to_pylist()
    ):
        if file["source_name"] in ([source] if source else SOURCE_COLUMNS):
            header, *data_rows = records(file["content"]) or [[]]
            yield file["file_id"], file["source_name"], header, list(
                enumerate(data_rows, start=1)
            )


def values(header, fields):
    return {
        name: field for name, field in zip(header, fields) if field not in NULL_MARKERS
    }


def parse_value(text, data_type):
    """Cast the text to the given data type, returning None if it is null or invalid."""
    if text is None or data_type == "string":
        return text
    if data_type == "timestamp_ntz":
        try:
            timestamp = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
        return timestamp if timestamp.isoformat(" ") == text else None
    if not NUMBER_PATTERN.fullmatch(text) or not math.isfinite(float(text)):
        return None
    if data_type == "double":
        return float(text)
    if data_type == "decimal(10,2)":
        in_range = abs(Decimal(text)) < Decimal("99999999.995")
        return (
            Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0
            if in_range
            else None
        )
    limit = {"smallint": 2**15, "bigint": 2**63}[data_type]
    return (
        int(text)
        if text.lstrip("+-").isdigit() and -limit <= int(text) < limit
        else None
    )


def find_validation_error(source, header, fields):
    """Return the record's first validation error as (reason, column, raw value), or None if it is valid."""
    if len(fields) > len(header):
        return "too_many_fields", None, None
    for name, text in values(header, fields).items():
        if parse_value(text, SOURCE_COLUMNS[source].get(name, "string")) is None:
            return "bad_value", name, text
    return None


def parse_record(source, header, fields):
    raw_values = values(header, fields)
    return {
        name: parse_value(raw_values.get(name), data_type)
        for name, data_type in SOURCE_COLUMNS[source].items()
    }
