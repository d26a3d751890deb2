"""Monetary aggregates, exact means and guards for floating-point values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(20,2)"


def total(amount: Column | str) -> Column:
    """Sum a monetary column, returning null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TYPE)


def amount_or_zero(amount: Column | str) -> Column:
    """Cast an amount to `MONEY_TYPE`, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TYPE)


def sum_or_zero(amount: str, condition: Column | None = None) -> Column:
    """Sum a monetary column over rows matching `condition`, returning 0 if there are no non-null values."""
    return amount_or_zero(
        F.sum(amount if condition is None else F.when(condition, F.col(amount)))
    )


def rounded_mean(int_col: str, scale: int, weight: str = "1") -> Column:
    """Return the exact mean rounded once, with ties away from zero, or null if there are no non-null values.

    Spark's decimal `avg` keeps four extra decimal places, causing double rounding: 3.00496 would become 3.01.
    """
    weighted_sum = f"CAST(sum(bigint({int_col}) * {weight}) AS decimal(20,0))"
    total_weight = f"sum(IF({int_col} IS NULL, 0, {weight}))"
    return F.expr(
        f"CAST(try_divide({weighted_sum}, {total_weight}) AS decimal(10,{scale}))"
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"CASE WHEN abs({col_name}) < double('Infinity') THEN {col_name} END")
