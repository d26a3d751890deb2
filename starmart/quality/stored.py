"""Data quality checks on persisted warehouse tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.constraints import (
    count_rule_violations,
    exceeds_limit,
    find_orphans,
)
from starmart.operators.history import filter_effective_versions
from starmart.operators.joins import union_all
from starmart.plans.audit import SUCCESS
from starmart.plans.warehouse import Warehouse
from starmart.schemas import AUDIT_LOG, LOAD_ORDER, STAR_SCHEMA, TableSpec


def find_scd2_violations(versions: DataFrame, key_col: str) -> DataFrame:
    """Find SCD2 business keys with gaps, overlaps or empty date ranges, or without exactly one current version.

    Overlaps are counted with a sweep line over version start and end dates, which avoids a self-join. Each key
    has one row per boundary date, regardless of how many versions it has.
    """
    version_counts = versions.groupBy(key_col).agg(
        F.count_if("is_current").alias("current_versions"),
        F.expr("count_if(expiry_date < effective_date) AS empty_versions"),
    )
    deltas = (
        filter_effective_versions(versions)
        .selectExpr(
            key_col,
            "stack(2, unix_date(effective_date), 1, unix_date(expiry_date) + 1, -1) AS (day, step)",
        )
        .groupBy(key_col, "day")
        .agg(F.sum("step").alias("change"), F.expr("count_if(step = 1) AS starting"))
    )
    day_window = Window.partitionBy(key_col).orderBy("day")
    coverage = (
        deltas.withColumns(
            {
                "covering": F.sum("change").over(day_window),
                "next_day": F.lead("day").over(day_window),
            }
        )
        .groupBy(key_col)
        .agg(
            F.expr("sum(next_day - day) FILTER (WHERE covering = 0) AS gap_days"),
            F.expr(
                "sum(starting * (covering - starting) + starting * (starting - 1) DIV 2) AS overlapping_pairs"
            ),
        )
    )
    metrics = version_counts.join(coverage, key_col, "left").fillna(
        0, ["gap_days", "overlapping_pairs"]
    )
    return metrics.where(
        "current_versions != 1 OR greatest(empty_versions, gap_days, overlapping_pairs) > 0"
    )


def compute_load_totals(warehouse: Warehouse) -> DataFrame:
    """Return each table's row, key and current-version counts alongside its audit log totals for successful loads."""
    table_counts = union_all(
        warehouse.read(spec).selectExpr(
            f"'{spec.name}' AS table_name",
            "count(*) AS table_rows",
            f"count(DISTINCT {spec.key}) AS distinct_keys",
            f"{'count_if(is_current)' if 'is_current' in spec.columns else 'bigint(NULL)'} AS current_rows",
        )
        for spec in LOAD_ORDER
    )
    audit_counts = (
        warehouse.read(AUDIT_LOG)
        .where(F.col("status") == SUCCESS)
        .groupBy("table_name")
        .agg(
            F.count("*").alias("success_rows"),
            F.expr("sum(rows_inserted + rows_updated) AS logged_rows"),
        )
    )
    return table_counts.join(audit_counts, "table_name", "left").fillna(
        0, ["success_rows", "logged_rows"]
    )


def count_constraint_violations(
    warehouse: Warehouse, specs: Sequence[TableSpec] = STAR_SCHEMA
) -> DataFrame:
    """Return one row per declared constraint on the given tables, with the number of rows that violate it."""
    return union_all(_count_table_violations(warehouse, spec) for spec in specs)


def _count_table_violations(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    df = warehouse.read(spec)
    rules = {
        f"required {field.name}": F.isnull(field.name)
        for field in spec.fields
        if field.required
    }
    rules |= {
        f"length {f.name}": exceeds_limit(F.col(f.name), f)
        for f in spec.fields
        if f.max_length
    }
    violation_counts = [count_rule_violations(df, rules).drop("checked")]
    for field in spec.fields:
        name = field.name
        if field.unique:
            duplicate_count_expr = (
                f"count({name}) - count(DISTINCT {name}) AS violations"
            )
            violation_counts.append(
                df.selectExpr(f"'unique {name}' AS rule", duplicate_count_expr)
            )
        if field.parent:
            orphans = find_orphans(
                df.groupBy(name).count(),
                name,
                warehouse.read(field.parent),
                field.parent.key,
            )
            orphan_count_expr = "coalesce(sum(count), 0) AS violations"
            violation_counts.append(
                orphans.selectExpr(f"'foreign_key {name}' AS rule", orphan_count_expr)
            )
    return union_all(violation_counts).selectExpr(
        f"'{spec.name}' AS table_name",
        "split_part(rule, ' ', 2) AS column_name",
        "split_part(rule, ' ', 1) AS rule",
        "violations",
    )
