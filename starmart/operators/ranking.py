"""Exact ranks and percentiles within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.ordered import (
    OrderedGroups,
    group_sum,
    previous_non_null,
    preceding_sum,
)
from starmart.sources.scratch import materialize


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute and materialize the `frequency` of each non-null value in each group."""
    frequencies = (
        df.where(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("frequency"))
    )
    return materialize(frequencies)


def exact_percentiles(
    frequencies: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Compute nearest-rank percentiles for each group from a `histogram`.

    Returns the keys and one column per percentile, such as ``p50``. Values are never interpolated.
    """
    groups = OrderedGroups.of(frequencies, keys, [value_col])
    cumulative = groups.scan(
        below=preceding_sum("frequency"), size=group_sum("frequency")
    ).rows
    agg_exprs = (
        f"min({value_col}) FILTER (WHERE (below + frequency) * 100 >= size * {p}) AS p{p}"
        for p in percents
    )
    return cumulative.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def with_rank(
    df: DataFrame, keys: Sequence[str], by_falling: str, identity: str, name: str
) -> DataFrame:
    """Add a per-group SQL RANK by the non-null `by_falling`, descending. `identity` must uniquely identify rows."""
    ranked = (
        OrderedGroups.of(df, keys, [F.desc(by_falling), identity])
        .scan(
            _ahead=preceding_sum(F.lit(1)), _value_ahead=previous_non_null(by_falling)
        )
        .scan(
            _tie_start=previous_non_null(
                F.expr(f"CASE WHEN NOT {by_falling} <=> _value_ahead THEN _ahead END")
            )
        )
    )
    return ranked.rows.selectExpr(
        *df.columns,
        f"IF({by_falling} <=> _value_ahead, _tie_start, _ahead) + 1 AS {name}",
    )
