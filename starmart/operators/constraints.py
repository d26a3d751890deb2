"""Database-style integrity constraints, implemented as DataFrame queries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.batch import Batch
from starmart.operators.joins import spread_join
from starmart.schemas import Field, BatchDefault, TableSpec


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint of their target table."""


def conform_to_schema(
    df: DataFrame,
    fields: Sequence[Field],
    batch: Batch | None = None,
    also: Sequence[str] = (),
) -> DataFrame:
    """Select the declared columns by name and cast them to their stored types.

    Undeclared columns are dropped unless listed in `also`. Missing columns get their defaults; explicit nulls are
    preserved. A missing required column with no default raises an error. Load date and time defaults need a `batch`.
    """
    input_cols = set(df.columns)
    defaults = {
        field.name: _default_value(field, batch)
        for field in fields
        if field.name not in input_cols
    }
    with_defaults_df = df.withColumns(defaults) if defaults else df
    casts = (
        f"CAST({field.name} AS {field.stored_type}) AS {field.name}" for field in fields
    )
    return with_defaults_df.selectExpr(*casts, *also)


def _default_value(field: Field, batch: Batch | None) -> Column:
    if isinstance(field.default, BatchDefault):
        if batch is None:
            raise ConstraintViolation(
                f"column {field.name} is omitted, and its default needs a batch"
            )
        return (
            batch.load_time
            if field.default is BatchDefault.LOAD_TIME
            else F.lit(batch.load_date)
        )
    if field.required and field.default is None:
        raise ConstraintViolation(
            f"required column {field.name} is omitted and has no default"
        )
    return F.lit(field.default)


def enforce(df: DataFrame, spec: TableSpec) -> None:
    """Raise `ConstraintViolation` if `df` has nulls in a required column or duplicates in a unique column."""
    fields = [field for field in spec.fields if field.name in df.columns]
    checks = {
        f"null {f.name}": f"count_if({f.name} IS NULL)" for f in fields if f.required
    }
    checks |= {
        f"repeated {f.name}": f"count({f.name}) - count(DISTINCT {f.name})"
        for f in fields
        if f.unique
    }
    counts = df.selectExpr(*checks.values()).collect()[0]
    violations = [
        f"{count} rows with {check}" for check, count in zip(checks, counts) if count
    ]
    if violations:
        raise ConstraintViolation(f"{spec.name} refuses {', '.join(violations)}")


def count_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Evaluate rules in one pass. A rule is true for a row that violates it and null where it doesn't apply.

    Returns one row per `rule`, even for empty input, with the counts of rows `checked` and `violations` found.
    """
    results = [
        F.struct(
            F.lit(name).alias("rule"),
            F.count(rule).alias("checked"),
            F.count_if(rule).alias("violations"),
        )
        for name, rule in rules.items()
    ]
    return df.agg(F.array(*results).alias("outcomes")).select(F.inline("outcomes"))


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the nulls in each of `columns`; see `count_rule_violations`."""
    return count_rule_violations(df, {name: F.isnull(name) for name in columns})


def exceeds_limit(value: Column, field: Field) -> Column:
    """Return whether a value exceeds the field's maximum length or numeric range; null for null and NaN."""
    if field.max_length:
        return F.length(value.cast("string")) > field.max_length
    return F.when(
        value.isNotNull() & ~F.isnan(value), value.try_cast(field.stored_type).isNull()
    )


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `row_count` and number of distinct rows (`variants`).

    Keys containing a null are excluded. Exact duplicates are counted before the shuffle, so a hot key's copies
    cost one row per task.
    """
    return (
        df.where(" AND ".join(f"{name} IS NOT NULL" for name in key_cols))
        .groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*key_cols)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("variants"))
        .where("row_count > 1")
    )


def find_orphans(
    df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return rows whose `foreign_key` has no match in `parent_df`. Null foreign keys are ignored."""
    parent_keys_df = parent_df.selectExpr(f"{parent_key} AS {foreign_key}").distinct()
    return spread_join(
        df.where(f"{foreign_key} IS NOT NULL"), parent_keys_df, foreign_key, "left_anti"
    )
