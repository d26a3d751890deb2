"""Load steps for the dimension tables.

A step applies an intake's batches to one stored table and returns its counts by batch id. It starts from the
table's state before those batches, so rerunning a step that was written but never logged creates no duplicates.
"""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import (
    FIRST_DAY,
    LAST_DAY,
    build_calendar,
    date_attributes,
)
from starmart.functions.text import row_hash
from starmart.operators import history
from starmart.operators.constraints import enforce
from starmart.operators.joins import union_all
from starmart.operators.keys import assign_surrogate_keys, get_max_key
from starmart.plans import members
from starmart.plans.audit import LoadCounts
from starmart.plans.intake import Intake
from starmart.plans.warehouse import Warehouse
from starmart.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_GEOGRAPHY,
    DIM_PAYMENT_TYPE,
    DIM_PRODUCT,
    DIM_SELLER,
    INPUT_TABLES,
    REJECTED_CUSTOMERS,
    REJECTED_PRODUCTS,
    REJECTED_SELLERS,
    TableSpec,
)
from starmart.session import run_concurrently
from starmart.sources.extracts import Sources
from starmart.sources.scratch import materialize

Step = Callable[[Warehouse, Intake], dict[str, LoadCounts]]

# An SCD2 table is compacted into one folder once this many batches have been appended, to keep reads fast.
MAX_ADDED_BATCHES = 30


def count_rows_per_batch(df: DataFrame) -> dict[str, int]:
    return dict(df.groupBy("etl_batch_id").count().collect())


def read_prior_batch_rows(
    warehouse: Warehouse, spec: TableSpec, intake: Intake
) -> DataFrame:
    """Read an append-only table, excluding rows written by an earlier attempt at these batches."""
    return warehouse.read_stored(spec).where(history.not_in_batches(intake.batch_ids))


def load_calendar(
    warehouse: Warehouse, intake: Intake, first: date = FIRST_DAY, last: date = LAST_DAY
) -> dict[str, LoadCounts]:
    """Write every date from `first` to `last` with the first batch; later batches add nothing."""
    if not read_prior_batch_rows(warehouse, DIM_DATE, intake).isEmpty():
        return {}
    warehouse.replace_partitions(
        DIM_DATE, _build_initial_calendar(intake, first, last), intake.batch_ids
    )
    return {intake.batch_ids[0]: LoadCounts(inserted=(last - first).days + 1)}


def load_growing_calendar(
    warehouse: Warehouse, intake: Intake, first: date = FIRST_DAY, last: date = LAST_DAY
) -> dict[str, LoadCounts]:
    """Like `load_calendar`, but also insert missing purchase and delivery dates with the next surrogate keys."""
    existing_df = read_prior_batch_rows(warehouse, DIM_DATE, intake)
    initial_dfs = (
        [_build_initial_calendar(intake, first, last)] if existing_df.isEmpty() else []
    )
    order_dates_df = intake.new_rows("orders").selectExpr(
        "explode(CAST(array(order_purchase_timestamp, order_delivered_customer_date) AS array<date>)) AS full_date",
        "load_date",
        "etl_batch_id",
    )
    dates_df = _assign_new_member_keys(
        _get_first_seen_values(order_dates_df, "full_date"),
        union_all([existing_df, *initial_dfs]),
        DIM_DATE,
        "full_date",
    )
    inserts_df = dates_df.withColumns(date_attributes("full_date")).withColumnRenamed(
        "load_date", "added_on"
    )
    return _insert_members(
        warehouse, intake, DIM_DATE, union_all([*initial_dfs, inserts_df])
    )


def will_add_calendar_date(warehouse: Warehouse, step: Step, day: str) -> Column:
    """Return whether `step` (either calendar step, or a partial with a custom range) will insert an order's date."""
    if getattr(step, "func", step) is load_growing_calendar:
        return F.isnotnull(day)
    bounds = {"first": FIRST_DAY, "last": LAST_DAY, **getattr(step, "keywords", {})}
    return F.col(day).between(bounds["first"], bounds["last"]) & F.lit(
        warehouse.read(DIM_DATE).isEmpty()
    )


def create_calendar(
    warehouse: Warehouse, first: date = FIRST_DAY, last: date = LAST_DAY
) -> None:
    """Write every date from `first` to `last` ahead of any batch, unless the calendar is already populated."""
    if warehouse.read(DIM_DATE).isEmpty():
        warehouse.replace(DIM_DATE, build_calendar(warehouse.spark, first, last))


def _build_initial_calendar(intake: Intake, first: date, last: date) -> DataFrame:
    return intake.batches[0].stamp(build_calendar(intake.sources.spark, first, last))


def load_payment_types(warehouse: Warehouse, intake: Intake) -> dict[str, LoadCounts]:
    """Insert the payment types not seen in any earlier batch."""
    types_df = _get_first_seen_values(intake.new_rows("payments"), "payment_type")
    existing_df = read_prior_batch_rows(warehouse, DIM_PAYMENT_TYPE, intake)
    inserts_df = _assign_new_member_keys(
        types_df, existing_df, DIM_PAYMENT_TYPE, "payment_type"
    )
    return _insert_members(warehouse, intake, DIM_PAYMENT_TYPE, inserts_df)


def load_sellers(warehouse: Warehouse, intake: Intake) -> dict[str, LoadCounts]:
    """Insert new sellers with their first address; quarantine rows with a conflicting address or a null id."""
    incoming_df = intake.new_rows("sellers")
    existing_df = read_prior_batch_rows(warehouse, DIM_SELLER, intake)
    inserts_df = _assign_new_member_keys(
        members.deduplicate_sellers(incoming_df), existing_df, DIM_SELLER, "seller_id"
    )
    flagged_df = members.flag_seller_conflicts(
        incoming_df, existing_df.unionByName(inserts_df)
    )
    reason = F.expr(
        "CASE WHEN seller_id IS NULL THEN 'null_id' WHEN conflicts THEN 'conflicting_address' END"
    )
    counts, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: _insert_members(warehouse, intake, DIM_SELLER, inserts_df),
            lambda: _write_quarantine(
                warehouse, intake, REJECTED_SELLERS, "seller", flagged_df, reason
            ),
        ],
    )
    return counts


def _get_first_seen_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a column, each with the first batch it appeared in."""
    per_batch_df = (
        df.where(f"{column} IS NOT NULL")
        .select(column, "load_date", "etl_batch_id")
        .distinct()
    )
    return per_batch_df.groupBy(column).agg(
        *(F.min(name).alias(name) for name in ("load_date", "etl_batch_id"))
    )


def _assign_new_member_keys(
    incoming_df: DataFrame, existing_df: DataFrame, spec: TableSpec, natural_key: str
) -> DataFrame:
    new_df = incoming_df.join(existing_df.select(natural_key), natural_key, "left_anti")
    return assign_surrogate_keys(
        new_df,
        spec.key,
        ["load_date", natural_key],
        after=get_max_key(existing_df, spec.key),
    )


def _insert_members(
    warehouse: Warehouse, intake: Intake, spec: TableSpec, df: DataFrame
) -> dict[str, LoadCounts]:
    enforce(df, spec)
    warehouse.replace_partitions(spec, df, intake.batch_ids)
    return {
        batch_id: LoadCounts(inserted=row_count)
        for batch_id, row_count in count_rows_per_batch(df).items()
    }


def merge_customers(warehouse: Warehouse, intake: Intake) -> dict[str, LoadCounts]:
    """Merge address changes into the SCD2 customer dimension. Only new versions are geocoded."""
    return _merge_history(
        warehouse,
        intake,
        DIM_CUSTOMER,
        REJECTED_CUSTOMERS,
        members.CUSTOMER_TRACKING,
        prepare=members.distinct_addresses,
        enrich=lambda versions_df: members.geocode(
            versions_df, intake.sources["geolocation"]
        ),
    )


def merge_products(warehouse: Warehouse, intake: Intake) -> dict[str, LoadCounts]:
    """Merge category, weight and length changes into the SCD2 product dimension."""
    return _merge_history(
        warehouse,
        intake,
        DIM_PRODUCT,
        REJECTED_PRODUCTS,
        members.PRODUCT_TRACKING,
        prepare=lambda products_df: members.prepare_products(
            products_df, intake.sources["categories"]
        ),
    )


class _HistoryStats(NamedTuple):
    """An SCD2 table's row count, its max key before the current batches, and whether an attempt at them left rows."""

    rows: int
    last_key: int | None
    attempted: bool | None


def _get_history_stats(
    warehouse: Warehouse, intake: Intake, spec: TableSpec
) -> _HistoryStats:
    is_prior_batch = history.not_in_batches(intake.batch_ids)
    aggregates = (
        F.count("*"),
        F.max(F.when(is_prior_batch, F.col(spec.key))),
        F.bool_or(~is_prior_batch),
    )
    return _HistoryStats(*warehouse.table(spec).read().agg(*aggregates).collect()[0])


def _merge_history(
    warehouse: Warehouse,
    intake: Intake,
    spec: TableSpec,
    quarantine_spec: TableSpec,
    scd2_spec: history.Scd2Spec,
    prepare: Callable[[DataFrame], DataFrame],
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> dict[str, LoadCounts]:
    """Run an SCD2 merge. First versions count as inserted, later ones as updated and unchanged hashes as skipped."""
    entity = scd2_spec.member.removesuffix("_id")
    raw_df = intake.new_rows(f"{entity}s")
    incoming_df, size_reference_df = (
        prepare(raw_df.where(f"{scd2_spec.member} IS NOT NULL")),
        raw_df,
    )
    stats = _get_history_stats(warehouse, intake, spec)
    if stats.rows:
        # Looking up stored versions takes several more passes, so materialize the rows to prepare them only once.
        incoming_df = size_reference_df = materialize(incoming_df, dense=True)
    incoming_counts = count_rows_per_batch(incoming_df)

    def merge_versions() -> dict[str, LoadCounts]:
        existing_df = history.roll_back_versions(
            warehouse.read_stored(spec), intake.batch_ids
        )
        matched_df = warehouse.read_versions(
            spec, incoming_df, counts=(stats.rows, sum(incoming_counts.values()))
        )
        prior_versions_df = history.roll_back_versions(matched_df, intake.batch_ids)
        versions_df = enrich(
            history.build_new_versions(
                incoming_df, scd2_spec, prior_versions_df, size_reference_df
            )
        )
        return _append_versions(
            warehouse, intake, spec, scd2_spec, existing_df, stats, versions_df
        )

    def quarantine_null_ids() -> None:
        _write_quarantine(
            warehouse,
            intake,
            quarantine_spec,
            entity,
            raw_df,
            F.when(F.isnull(scd2_spec.member), "null_id"),
        )

    version_counts, _ = run_concurrently(
        warehouse.spark, [merge_versions, quarantine_null_ids]
    )
    counts = {}
    for batch_id, row_count in incoming_counts.items():
        inserted, updated, _ = version_counts.get(batch_id, LoadCounts())
        counts[batch_id] = LoadCounts(inserted, updated, row_count - inserted - updated)
    return counts


def _append_versions(
    warehouse: Warehouse,
    intake: Intake,
    spec: TableSpec,
    scd2_spec: history.Scd2Spec,
    existing_df: DataFrame,
    stats: _HistoryStats,
    versions_df: DataFrame,
) -> dict[str, LoadCounts]:
    """Append only the new versions, if any; `Warehouse.read_stored` expires the superseded ones."""
    # The hash is a version's widest column, so it is recomputed here instead of being carried through the shuffles.
    sort_cols = ["load_date", spec.versioned_by, "version_no"]
    keyed_df = assign_surrogate_keys(
        versions_df.drop("row_hash"),
        spec.key,
        sort_cols,
        after=stats.last_key or 0,
        dense=True,
    )
    keyed_df = keyed_df.withColumn("row_hash", row_hash(scd2_spec.tracked))

    def write_versions() -> None:
        enforce(keyed_df, spec)
        if (
            stats.last_key is None
            or len(warehouse.table(spec).partitions()) >= MAX_ADDED_BATCHES
        ):
            warehouse.replace(
                spec,
                union_all(
                    [
                        history.expire_replaced_versions(
                            existing_df, keyed_df, spec.versioned_by
                        ),
                        keyed_df,
                    ]
                ),
            )
        elif stats.attempted or not keyed_df.isEmpty():
            warehouse.replace_partitions(spec, keyed_df, intake.batch_ids)

    is_first_version = F.col("version_no") == 1
    per_batch_df = keyed_df.groupBy("etl_batch_id").agg(
        F.count_if(is_first_version), F.count_if(~is_first_version)
    )
    _, batch_counts = run_concurrently(
        warehouse.spark, [write_versions, per_batch_df.collect]
    )
    return {
        batch_id: LoadCounts(inserted, updated)
        for batch_id, inserted, updated in batch_counts
    }


def _write_quarantine(
    warehouse: Warehouse,
    intake: Intake,
    spec: TableSpec,
    entity: str,
    df: DataFrame,
    reason: Column,
) -> None:
    warehouse.replace_partitions(
        spec, to_quarantine_records(df, entity, reason), intake.batch_ids
    )


def to_quarantine_records(df: DataFrame, entity: str, reason: Column) -> DataFrame:
    """Return a quarantine record, with the full source row as JSON, for each row with a non-null `reason`."""
    record_json = F.expr(
        f"to_json(struct({', '.join(INPUT_TABLES[f'raw_{entity}s'])}))"
    )
    flagged_df = df.withColumns(
        {"reason": reason, "member_id": F.col(f"{entity}_id"), "record": record_json}
    )
    return flagged_df.where("reason IS NOT NULL")


def refresh_geography(warehouse: Warehouse, sources: Sources) -> None:
    """Recompute every zip prefix from all extracts and upsert it. Existing prefixes keep their surrogate keys."""
    existing_df = warehouse.read(DIM_GEOGRAPHY)
    geography_df = members.build_geography(sources)
    key = DIM_GEOGRAPHY.key
    new_df = geography_df.join(existing_df, "zip_code", "left_anti")
    inserts_df = assign_surrogate_keys(
        new_df, key, ["zip_code"], after=get_max_key(existing_df, key)
    )
    updates_df = geography_df.join(existing_df.select("zip_code", key), "zip_code")
    unmatched_df = existing_df.join(geography_df, "zip_code", "left_anti")
    warehouse.replace(DIM_GEOGRAPHY, union_all([inserts_df, updates_df, unmatched_df]))
