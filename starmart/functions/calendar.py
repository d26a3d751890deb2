"""Date dimension helpers: the default calendar range and date attributes."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Inclusive bounds of the default calendar.
FIRST_DAY = date(2015, 1, 1)
LAST_DAY = date(2020, 12, 31)


def date_series(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Return one row per `full_date` from `start_date` to `end_date` inclusive, with `date_key` numbered from 1."""
    return spark.range(0, (end_date - start_date).days + 1, numPartitions=1).selectExpr(
        "CAST(id + 1 AS int) AS date_key",
        f"date_add(DATE '{start_date}', CAST(id AS int)) AS full_date",
    )


def date_attributes(date_col: str) -> dict[str, Column]:
    """Derive the date dimension attributes from `date_col`, using ISO weeks and weekdays starting at Monday = 0."""
    date_parts = {
        "day_of_week": F.weekday(date_col),
        "day_of_month": F.dayofmonth(date_col),
        "day_of_year": F.dayofyear(date_col),
        "week_of_year": F.weekofyear(date_col),
        "month_num": F.month(date_col),
        "quarter": F.quarter(date_col),
        "year": F.year(date_col),
    }
    return {
        **{name: expr.cast("smallint") for name, expr in date_parts.items()},
        "day_name": F.date_format(date_col, "EEEE"),
        "month_name": F.date_format(date_col, "MMMM"),
        "is_weekend": F.weekday(date_col) >= 5,
    }


def build_calendar(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    return date_series(spark, start_date, end_date).withColumns(
        date_attributes("full_date")
    )


def in_calendar(date_col: str) -> Column:
    """Return whether the date is within the default calendar range, or null for a null date."""
    return F.expr(
        f"{date_col} >= DATE '{FIRST_DAY}' AND {date_col} <= DATE '{LAST_DAY}'"
    )


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")
