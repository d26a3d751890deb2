"""Backfill a late-arriving customer and product extract into the SCD2 dimensions.

Only the members in that extract are replayed. Changing earlier history can affect only whether a later day's first row
starts a version, so versions are matched by member, effective date and position counted from the end of that day.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.batch import Batch, assign_daily_batches
from starmart.functions.text import row_hash
from starmart.operators import history
from starmart.operators.constraints import conform_to_schema
from starmart.operators.joins import sparse_join, spread_join, union_all
from starmart.operators.key_filter import might_match
from starmart.operators.keys import assign_surrogate_keys, get_max_key
from starmart.plans import audit, members
from starmart.plans.audit import LoadCounts, AuditEntry
from starmart.plans.corrections import (
    update_facts,
    apply_fact_changes,
    any_column_differs,
)
from starmart.plans.warehouse import Warehouse
from starmart.schemas import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ORDERS,
    FACT_RETURNS,
    TableSpec,
)
from starmart.session import run_concurrently
from starmart.sources.extracts import Sources
from starmart.sources.scratch import freeing_intermediates, materialize
from starmart.sources.table import Draft

SCD2_DIMENSIONS = {DIM_CUSTOMER: "customer", DIM_PRODUCT: "product"}
_TRACKING = {
    DIM_CUSTOMER: members.CUSTOMER_TRACKING,
    DIM_PRODUCT: members.PRODUCT_TRACKING,
}
# Columns of a retained version that are recomputed because they depend on the surrounding versions.
_VERSION_STATE_COLUMNS = (
    "version_no",
    "expiry_date",
    "is_current",
    "closed_by_batch_id",
)


class IncompleteSourcesError(ValueError):
    """Raised when the sources are missing rows that existing versions were built from."""


class _Repair(NamedTuple):
    """A dimension's staged replacement, if needed, and the mapping from the facts' (key, load_date) to new keys."""

    draft: Draft | None
    moves: DataFrame
    entry: AuditEntry


@freeing_intermediates()
def splice_extract(
    warehouse: Warehouse, sources: Sources, day: date, batch: Batch
) -> None:
    """Rebuild SCD2 history as if the customer and product extract for `day` had been loaded on time.

    `sources` must include that extract and all loaded ones. Retained versions keep their surrogate keys, and order
    and return facts are remapped to the versions now valid on their load date. No facts are inserted or deleted.
    The operation is idempotent. An interrupted backfill must be rerun before the next load and then assigns the
    same keys. If `day` had no batch, none is created here, so later catch-up loads must start after it.
    """
    latest_batch = audit.get_latest_batch(warehouse)
    through = max(day, latest_batch.load_date) if latest_batch else day
    staging_tasks = (
        partial(_stage_repair, warehouse, sources, spec, day, through, batch)
        for spec in SCD2_DIMENSIONS
    )
    repairs = dict(
        zip(SCD2_DIMENSIONS, run_concurrently(warehouse.spark, staging_tasks))
    )
    update_counts = _remap_fact_keys(
        warehouse, {spec.key: repair.moves for spec, repair in repairs.items()}
    )
    for repair in repairs.values():
        if repair.draft:
            repair.draft.publish()
    notes = f"rebound after the extract of {day}"
    fact_entries = [
        AuditEntry(batch, spec.name, LoadCounts(updated=n), audit.MERGED, notes)
        for spec, n in update_counts.items()
    ]
    audit.append_entries(
        warehouse, [*(repair.entry for repair in repairs.values()), *fact_entries]
    )


def _stage_repair(
    warehouse: Warehouse,
    sources: Sources,
    spec: TableSpec,
    day: date,
    through: date,
    batch: Batch,
) -> _Repair:
    natural_key = spec.versioned_by
    raw = sources[f"{SCD2_DIMENSIONS[spec]}s"]
    stored = warehouse.read_stored(spec)
    affected = materialize(
        raw.where(F.col("extract_date") == day).select(natural_key).distinct()
    )
    is_candidate = might_match(affected, [natural_key])
    rows = spread_join(
        raw.where(is_candidate & (F.col("extract_date") <= through)),
        affected,
        natural_key,
        "left_semi",
    )
    incoming = materialize(_prepare_source_rows(sources, spec, rows))
    existing = materialize(
        spread_join(stored.where(is_candidate), affected, natural_key, "left_semi")
    )
    _validate_version_lineage(existing, incoming, spec)
    rebuilt = _with_intraday_rank(
        materialize(history.build_new_versions(incoming, _TRACKING[spec])), natural_key
    )

    join_keys = [natural_key, "effective_date", "place_in_day"]
    existing_ranked = _with_intraday_rank(existing, natural_key)
    new_states = rebuilt.selectExpr(
        *join_keys, *(f"{name} AS new_{name}" for name in _VERSION_STATE_COLUMNS)
    )
    matched = materialize(spread_join(existing_ranked, new_states, join_keys))
    retained = matched.withColumns(
        {name: F.col(f"new_{name}") for name in _VERSION_STATE_COLUMNS}
    ).select(*stored.columns)
    unmatched = spread_join(
        rebuilt, existing_ranked.select(*join_keys), join_keys, "left_anti"
    )
    if spec is DIM_CUSTOMER:
        unmatched = members.geocode(unmatched, sources["geolocation"])
    inserts = assign_surrogate_keys(
        unmatched,
        spec.key,
        ["load_date", natural_key, "version_no"],
        after=get_max_key(stored, spec.key),
    )
    repaired = retained.union(conform_to_schema(inserts, spec.stored_fields))

    count_tasks = [
        inserts.count,
        matched.where(any_column_differs(_VERSION_STATE_COLUMNS, "new_")).count,
        matched.count,
        existing.count,
    ]
    num_inserted, num_updated, num_retained, num_existing = run_concurrently(
        warehouse.spark, count_tasks
    )
    draft = None
    if num_inserted or num_updated or num_retained < num_existing:
        draft = warehouse.table(spec).draft(
            sparse_join(stored, affected, natural_key, "left_anti").union(repaired)
        )
    notes = (
        f"extract of {day} spliced in; {num_existing - num_retained} versions removed"
    )
    entry = AuditEntry(
        batch,
        spec.name,
        LoadCounts(num_inserted, num_updated, num_retained - num_updated),
        audit.MERGED,
        notes,
    )
    return _Repair(
        draft,
        materialize(_build_key_mapping(warehouse, spec, existing, repaired)),
        entry,
    )


def _prepare_source_rows(sources: Sources, spec: TableSpec, df: DataFrame) -> DataFrame:
    if spec is DIM_CUSTOMER:
        return members.distinct_addresses(assign_daily_batches(df))
    return members.prepare_products(assign_daily_batches(df), sources["categories"])


def _validate_version_lineage(
    existing: DataFrame, incoming: DataFrame, spec: TableSpec
) -> None:
    source_hashes = incoming.select(
        spec.versioned_by,
        F.col("load_date").alias("effective_date"),
        row_hash(_TRACKING[spec].tracked).alias("row_hash"),
    )
    if orphan := spread_join(
        existing, source_hashes.distinct(), source_hashes.columns, "left_anti"
    ).first():
        raise IncompleteSourcesError(
            f"no source row explains {orphan[spec.versioned_by]} of {orphan.effective_date}"
        )


def _with_intraday_rank(versions: DataFrame, natural_key: str) -> DataFrame:
    day_keys = [natural_key, "effective_date"]
    max_versions = versions.groupBy(*day_keys).agg(
        F.max("version_no").alias("last_of_day")
    )
    return spread_join(versions, max_versions, day_keys).withColumn(
        "place_in_day", F.expr("last_of_day - version_no")
    )


def _build_key_mapping(
    warehouse: Warehouse, spec: TableSpec, existing: DataFrame, repaired: DataFrame
) -> DataFrame:
    key, natural_key = spec.key, spec.versioned_by
    fact_keys = (
        warehouse.read_stored(FACT_ORDERS)
        .select(key, "load_date")
        .distinct()
        .join(existing.select(key, natural_key), key)
    )
    effective = history.filter_effective_versions(repaired).selectExpr(
        natural_key, f"{key} AS new_{key}", "effective_date", "expiry_date"
    )
    remapped = spread_join(
        fact_keys, effective, natural_key, where=history.valid_on(F.col("load_date"))
    )
    return remapped.where(f"{key} != new_{key}").select(key, "load_date", f"new_{key}")


def _remap_fact_keys(
    warehouse: Warehouse, key_mappings: Mapping[str, DataFrame]
) -> dict[TableSpec, int]:
    """Remap fact foreign keys. Update returns first, since their changes are derived from the original order facts."""
    facts = warehouse.read_stored(FACT_ORDERS)
    keys = list(key_mappings)
    for key, mapping in key_mappings.items():
        facts = sparse_join(facts, mapping, [key, "load_date"], "left")
    remapped = facts.withColumns(
        {f"new_{key}": F.coalesce(f"new_{key}", key) for key in keys}
    )
    new_keys = (f"new_{key}" for key in keys)
    changes = materialize(
        remapped.where(any_column_differs(keys, "new_")).select(
            FACT_ORDERS.key, "purchase_month", *new_keys
        )
    )

    returns = warehouse.read_stored(FACT_RETURNS)
    update_counts = {}
    counts_by_batch = dict(
        returns.join(changes, FACT_ORDERS.key, "left_semi")
        .groupBy("etl_batch_id")
        .count()
        .collect()
    )
    if counts_by_batch:
        affected_returns = returns.where(F.col("etl_batch_id").isin(*counts_by_batch))
        warehouse.replace_partitions(
            FACT_RETURNS,
            apply_fact_changes(affected_returns, changes, keys),
            counts_by_batch,
        )
        update_counts[FACT_RETURNS] = sum(counts_by_batch.values())
    return {FACT_ORDERS: update_facts(warehouse, changes, keys), **update_counts}


def get_versions_with_lineage(warehouse: Warehouse, sources: Sources) -> DataFrame:
    """Return the stored versions of both SCD2 dimensions, each with the `row_id` of the source row that created it."""

    def get_lineage(spec: TableSpec) -> DataFrame:
        raw = sources[f"{SCD2_DIMENSIONS[spec]}s"]
        join_keys = [spec.versioned_by, "version_no"]
        incoming = _prepare_source_rows(sources, spec, raw).withColumn(
            "row_id", F.col("position")
        )
        lineage = history.build_new_versions(
            incoming, _TRACKING[spec], sized_by=raw
        ).select(*join_keys, "row_id")
        return spread_join(
            warehouse.read_stored(spec), lineage, join_keys, "left"
        ).selectExpr(
            f"'{SCD2_DIMENSIONS[spec]}' AS dimension",
            f"{spec.key} AS version_key",
            f"{spec.versioned_by} AS member_id",
            *("row_id", "effective_date", "expiry_date"),
        )

    return union_all(
        run_concurrently(
            warehouse.spark, (partial(get_lineage, spec) for spec in SCD2_DIMENSIONS)
        )
    )


def compare_versions(
    before: DataFrame, after: DataFrame, facts: DataFrame
) -> DataFrame:
    """Compare `get_versions_with_lineage` before and after a backfill, returning both expiry dates and fact counts."""
    stack_args = ", ".join(
        f"'{name}', {spec.key}" for spec, name in SCD2_DIMENSIONS.items()
    )
    join_keys = ["dimension", "version_key"]
    fact_counts = (
        facts.selectExpr(
            f"stack({len(SCD2_DIMENSIONS)}, {stack_args}) AS (dimension, version_key)"
        )
        .groupBy(*join_keys)
        .count()
    )
    old = before.withColumnRenamed("expiry_date", "old_expiry_date")
    new = after.withColumnRenamed("expiry_date", "new_expiry_date").join(
        fact_counts, join_keys, "left"
    )
    return old.join(
        new, [*join_keys, "row_id", "member_id", "effective_date"], "full"
    ).selectExpr(
        *(
            "dimension",
            "row_id",
            "member_id",
            "effective_date",
            "old_expiry_date",
            "new_expiry_date",
        ),
        "coalesce(count, 0) AS facts",
    )
