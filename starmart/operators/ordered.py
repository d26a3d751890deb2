"""Window functions over groups of any size.

A Spark window sorts each group in a single task. `OrderedGroups` first estimates group sizes and uses a regular
window for groups within the limit. Larger groups are range-partitioned and scanned in parallel. Each range's
results are then combined with values from the other ranges, taken from a summary with one row per range.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starmart.operators.joins import spread_join
from starmart.sources.scratch import materialize

# Session config for the maximum number of rows per group that a single task may sort.
MAX_GROUP_ROWS_SETTING = "spark.starmart.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Expected sample size for a group at the limit. Estimates suffice, as they only select between two exact strategies.
_SIZE_ESTIMATE_SAMPLE_ROWS = 200


@dataclass(frozen=True)
class WindowScan:
    """A window function that gives the same result over individual rows and over per-range summaries."""

    value: Column | str
    over: Callable[[Column | str, WindowSpec], Column]
    summarise: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous_non_null(value: Column | str) -> WindowScan:
    """Build a scan for the last non-null value in the group's preceding rows."""
    return WindowScan(
        value,
        over=lambda v, window: F.last(v, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        summarise=lambda v: F.max_by(v, F.when(F.isnotnull(v), F.col("_place"))),
        combine=F.coalesce,
    )


def next_value(value: Column | str) -> WindowScan:
    """Build a scan for the value in the group's next row. `value` must never be null."""
    return WindowScan(
        value,
        over=lambda v, window: F.lead(v).over(window),
        summarise=lambda v: F.min_by(v, "_place"),
        combine=F.coalesce,
    )


def preceding_sum(value: Column | str) -> WindowScan:
    """Build a scan that sums an integer column over the group's preceding rows, giving 0 for the first row."""
    return WindowScan(
        value,
        over=lambda v, window: F.coalesce(
            F.sum(v).over(_preceding_rows_frame(window)), F.lit(0)
        ),
        summarise=F.sum,
        combine=operator.add,
    )


def group_sum(value: Column | str) -> WindowScan:
    """Build a scan that sums an integer column over the entire group."""
    return WindowScan(
        value,
        over=lambda v, window: F.sum(v).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        summarise=F.sum,
        combine=lambda _range_total, group_total: group_total,
    )


def find_large_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys of groups estimated to be too large to sort in a single task."""
    limit = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )
    fraction = min(1.0, _SIZE_ESTIMATE_SAMPLE_ROWS / limit)
    sampled = df.select(*keys).sample(fraction, seed=0)
    return (
        sampled.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .where(f"_rows > {limit * fraction}")
        .drop("_rows")
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` (including null keys) and sorted within each group by `order`, nulls first."""

    keys: Sequence[str]
    order: Sequence[Column | str]
    ordinary: DataFrame
    ranged: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        sized_by: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Estimate group sizes and range-partition the large groups. `order` must be unique within each group.

        Estimation triggers a Spark job. If `df` is expensive to compute, materialize it first, or pass a cheaper
        DataFrame with groups of similar or larger size as `sized_by`.
        """
        large_keys = find_large_groups(df if sized_by is None else sized_by, keys)
        if large_keys.isEmpty():
            return cls(keys, order, df)
        large_keys = materialize(large_keys)
        ranged = (
            spread_join(df, large_keys, keys, "left_semi", nulls_match=True)
            .repartitionByRange(*keys, *order)
            .sortWithinPartitions(*keys, *order)
            .withColumns(
                {
                    "_range": F.spark_partition_id(),
                    "_place": F.monotonically_increasing_id(),
                }
            )
        )
        # Range boundaries are sampled, so they are stable only after the rows are materialized.
        return cls(
            keys,
            order,
            spread_join(df, large_keys, keys, "left_anti", nulls_match=True),
            materialize(ranged),
        )

    def scan(self, **scans: WindowScan) -> "OrderedGroups":
        """Add a column for each scan."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        ordinary = self.ordinary.withColumns(
            {name: scan.over(scan.value, window) for name, scan in scans.items()}
        )
        return replace(
            self,
            ordinary=ordinary,
            ranged=None if self.ranged is None else self._scan_ranges(scans),
        )

    def where(self, condition: Column | str) -> "OrderedGroups":
        """Filter the rows. Subsequent scans see only those that match."""
        ranged = None if self.ranged is None else self.ranged.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), ranged=ranged)

    @property
    def rows(self) -> DataFrame:
        if self.ranged is None:
            return self.ordinary
        return self.ordinary.unionByName(self.ranged.drop("_range", "_place"))

    def _scan_ranges(self, scans: dict[str, WindowScan]) -> DataFrame:
        range_keys = [*self.keys, "_range"]
        carry_cols = {name: f"_carried_{name}" for name in scans}
        summary_window = Window.partitionBy(*self.keys).orderBy("_range")
        carry_df = (
            self.ranged.groupBy(*range_keys)
            .agg(
                *(
                    scan.summarise(scan.value).alias(carry_cols[name])
                    for name, scan in scans.items()
                )
            )
            .withColumns(
                {
                    carry_cols[name]: scan.over(carry_cols[name], summary_window)
                    for name, scan in scans.items()
                }
            )
        )
        range_window = Window.partitionBy(*range_keys).orderBy("_place")
        results = {
            name: scan.combine(
                scan.over(scan.value, range_window), F.col(carry_cols[name])
            )
            for name, scan in scans.items()
        }
        return (
            spread_join(self.ranged, carry_df, range_keys, nulls_match=True)
            .withColumns(results)
            .drop(*carry_cols.values())
        )
