"""Profile source data to detect bad extracts before they are loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import finite_or_null
from starmart.operators.joins import spread_join, union_all
from starmart.operators.ranking import exact_percentiles, histogram
from starmart.schemas import DATED_SOURCES, SOURCE_COLUMNS
from starmart.sources.extracts import Sources


def profile_columns(sources: Sources) -> DataFrame:
    """Compute row, null and exact distinct counts per column and extract, plus blanks and max length for strings."""
    group_columns = ("table_name", "extract_date", "column_name", "is_text")
    value_counts = (
        union_all(_unpivot_source(sources, source) for source in DATED_SOURCES)
        .groupBy(*group_columns, "value")
        .count()
    )
    profiles = value_counts.groupBy(*group_columns).agg(
        F.sum("count").alias("row_count"),
        F.expr("sum(IF(value IS NULL, count, 0)) AS null_values"),
        F.count("value").alias("distinct_values"),
        F.expr(
            "sum(IF(trim(value) = '', count, 0)) FILTER (WHERE is_text) AS empty_values"
        ),
        F.expr("max(length(value)) FILTER (WHERE is_text) AS max_length"),
    )
    return profiles.drop("is_text")


def _unpivot_source(sources: Sources, source: str) -> DataFrame:
    """Unpivot a source to one row per value, cast to strings that are equal if and only if the values are."""

    def build_stack_args(name: str, data_type: str) -> str:
        value = (
            f"CASE WHEN {name} = 0 THEN 0 WHEN NOT isnan({name}) THEN {name} END"
            if data_type == "double"
            else name
        )
        return f"'{name}', {data_type == 'string'}, string({value})"

    stack_args = [
        build_stack_args(*column) for column in SOURCE_COLUMNS[source].items()
    ]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, is_text, value)"
    return sources[source].selectExpr(
        f"'raw_{source}' AS table_name", "extract_date", stack_expr
    )


def detect_header_drift(headers: DataFrame) -> DataFrame:
    """Find files whose `header` differs from the declared schema for their `source_name`, and report how."""
    expected_header = F.coalesce(
        *(
            F.when(F.col("source_name") == source, F.lit(list(columns)))
            for source, columns in SOURCE_COLUMNS.items()
        )
    )

    def format_difference(left: str, right: str) -> Column:
        return F.array_join(
            F.filter(left, lambda name: ~F.array_contains(right, name)), ","
        )

    drifted = headers.withColumn("declared", expected_header).where(
        "header != declared"
    )
    differences = {
        "missing_columns": format_difference("declared", "header"),
        "extra_columns": format_difference("header", "declared"),
        "reordered": F.array_intersect("header", "declared")
        != F.array_intersect("declared", "header"),
    }
    return drifted.withColumns(differences).drop("header", "declared")


def find_geolocation_outliers(
    geolocation: DataFrame, max_degrees: float = 0.5
) -> DataFrame:
    """Find zip prefixes with points more than `max_degrees` from their median, and their mean excluding outliers."""
    points = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("prefix"),
        finite_or_null("geolocation_lat").alias("lat"),
        finite_or_null("geolocation_lng").alias("lng"),
    ).dropna()
    keys = ["prefix", "axis"]
    coordinate_counts = histogram(
        points.unpivot("prefix", ["lat", "lng"], "axis", "degrees"), keys, "degrees"
    )
    medians = (
        exact_percentiles(coordinate_counts, keys, "degrees", [50])
        .groupBy("prefix")
        .agg(
            *(
                F.expr(f"max(p50) FILTER (WHERE axis = '{axis}') AS median_{axis}")
                for axis in ("lat", "lng")
            )
        )
    )
    is_outlier = (
        F.expr("greatest(abs(lat - median_lat), abs(lng - median_lng))") > max_degrees
    )
    prefix_stats = (
        spread_join(points, medians, "prefix")
        .groupBy("prefix", "median_lat", "median_lng")
        .agg(
            F.count("*").alias("points"),
            F.count_if(is_outlier).alias("outliers"),
            *(
                F.avg(F.when(~is_outlier, F.col(axis))).alias(f"clean_{axis}")
                for axis in ("lat", "lng")
            ),
        )
    )
    return prefix_stats.where("outliers > 0").selectExpr(
        "string(prefix) AS zip_code",
        "points",
        "outliers",
        "median_lat",
        "median_lng",
        "clean_lat",
        "clean_lng",
    )
