"""Type 2 slowly changing dimensions (SCD2): a change expires a member's current row and inserts a new version.

Incoming rows carry a `load_date`, an `etl_batch_id` and a `position` within their batch. Any number of batches
can be merged in one pass, with the same result as merging them sequentially.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import row_hash
from starmart.operators.joins import union_all
from starmart.operators.ordered import (
    OrderedGroups,
    next_value,
    previous_non_null,
    preceding_sum,
)
from starmart.schemas import OPEN_END_DATE


@dataclass(frozen=True)
class Scd2Spec:
    """A dimension's natural key and the tracked attributes whose changes create a new version."""

    member: str
    tracked: tuple[str, ...]


def compare_with_current(
    incoming_df: DataFrame,
    spec: Scd2Spec,
    dim_df: DataFrame | None = None,
    sized_by: DataFrame | None = None,
) -> OrderedGroups:
    """Order rows per natural key, adding `row_hash` and the preceding row's hash as `current_hash`.

    The key's current version in `dim_df`, if any, sorts first, as a row with a `stored_version_no` and no
    load date. Rows with a null key are dropped. `sized_by` is a cheaper DataFrame with the same keys, such as
    the raw rows; see `OrderedGroups.of`.
    """
    df = incoming_df.where(f"{spec.member} IS NOT NULL").withColumns(
        {
            "row_hash": row_hash(spec.tracked),
            "stored_version_no": F.lit(None).cast("int"),
        }
    )
    if dim_df is not None:
        current_df = dim_df.where("is_current").selectExpr(
            spec.member, "row_hash", "version_no AS stored_version_no"
        )
        incoming_keys = (
            (df if sized_by is None else sized_by).select(spec.member).distinct()
        )
        df = union_all([df, current_df.join(incoming_keys, spec.member, "left_semi")])
    groups = OrderedGroups.of(df, [spec.member], ["load_date", "position"], sized_by)
    return groups.scan(current_hash=previous_non_null("row_hash"))


def is_new_version() -> Column:
    """Return whether a row from `compare_with_current` changes any tracked attribute."""
    return F.expr("NOT row_hash <=> current_hash")


def build_new_versions(
    incoming_df: DataFrame,
    spec: Scd2Spec,
    dim_df: DataFrame | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Build the versions that `incoming_df` adds to a dimension, numbered per natural key, without surrogate keys.

    Rows matching their key's current hash are skipped, so changes to untracked attributes alone are lost. A
    version superseded within its own batch expires the day before its effective date.
    """
    versions = (
        compare_with_current(incoming_df, spec, dim_df, sized_by)
        .where(is_new_version() | F.expr("stored_version_no IS NOT NULL"))
        .scan(
            versions_before=preceding_sum(F.expr("coalesce(stored_version_no, 1)")),
            replaced_on=next_value("load_date"),
            closed_by_batch_id=next_value("etl_batch_id"),
        )
    )
    return versions.rows.where("stored_version_no IS NULL").selectExpr(
        *(name for name in incoming_df.columns if name != "position"),
        "CAST(versions_before + 1 AS int) AS version_no",
        "load_date AS effective_date",
        f"coalesce(date_sub(replaced_on, 1), DATE '{OPEN_END_DATE}') AS expiry_date",
        "replaced_on IS NULL AS is_current",
        "row_hash",
        "closed_by_batch_id",
    )


def expire_replaced_versions(
    dim_df: DataFrame, new_versions: DataFrame, natural_key: str
) -> DataFrame:
    """Return the dimension with each superseded version expired the day before its successor takes effect."""
    successors = new_versions.where("version_no > 1").selectExpr(
        natural_key,
        "version_no - 1 AS version_no",
        "effective_date AS replaced_on",
        "etl_batch_id AS replaced_by",
    )
    updated_df = dim_df.join(
        successors, [natural_key, "version_no"], "left"
    ).withColumns(
        {
            "expiry_date": F.expr("coalesce(date_sub(replaced_on, 1), expiry_date)"),
            "is_current": F.expr("is_current AND replaced_on IS NULL"),
            "closed_by_batch_id": F.expr("coalesce(replaced_by, closed_by_batch_id)"),
        }
    )
    return updated_df.selectExpr(*dim_df.columns)


def roll_back_versions(dim_df: DataFrame, batch_ids: Sequence[str]) -> DataFrame:
    """Roll back the dimension's latest batches: remove the versions they inserted and reopen those they expired."""
    return reopen_versions(dim_df.where(not_in_batches(batch_ids)), batch_ids)


def reopen_versions(dim_df: DataFrame, batch_ids: Sequence[str]) -> DataFrame:
    """Reopen the versions expired by the given batches, leaving other rows unchanged."""
    should_reopen = F.col("closed_by_batch_id").isin(*batch_ids)
    return dim_df.withColumns(
        {
            "expiry_date": F.when(should_reopen, F.lit(OPEN_END_DATE)).otherwise(
                F.col("expiry_date")
            ),
            "is_current": F.when(should_reopen, True).otherwise(F.col("is_current")),
            "closed_by_batch_id": F.when(~should_reopen, F.col("closed_by_batch_id")),
        }
    )


def not_in_batches(batch_ids: Sequence[str]) -> Column:
    """Return a predicate matching rows that were not inserted by any of the given batches."""
    batch_id = F.col("etl_batch_id")
    return batch_id.isNull() | ~batch_id.isin(*batch_ids)


def valid_on(as_of_date: Column) -> Column:
    """Return whether a version is effective on `as_of_date`. At most one version per natural key matches."""
    return as_of_date.between(F.col("effective_date"), F.col("expiry_date"))


def filter_effective_versions(versions: DataFrame) -> DataFrame:
    """Keep versions effective for at least a day: at most one per key and load date, however many changes occurred."""
    return versions.where("effective_date <= expiry_date")


def collect_timeline(effective_date_col: str, *value_cols: str) -> Column:
    """Collect `value_cols` with their effective date (`since`). Expects at most one row per group and load date."""
    return F.expr(
        f"collect_list(struct({effective_date_col} AS since, {', '.join(value_cols)}))"
    )


def timeline_entry_as_of(timeline_col: str, as_of_date: str) -> Column:
    """Return the `collect_timeline` entry in effect on `as_of_date`, or null before the first entry."""
    return F.expr(
        f"array_max(filter({timeline_col}, entry -> entry.since <= {as_of_date}))"
    )
