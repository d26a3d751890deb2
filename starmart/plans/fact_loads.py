"""Load steps for the order and return fact tables."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starmart.batch import assign_single_batch, assign_daily_batches
from starmart.functions.calendar import month_start
from starmart.functions.orders import is_canceled
from starmart.operators.constraints import conform_to_schema, enforce
from starmart.operators.history import timeline_entry_as_of, not_in_batches
from starmart.operators.joins import (
    look_up_by_distinct_keys,
    find_missing_keys,
    sparse_join,
    spread_join,
)
from starmart.operators.key_filter import might_match
from starmart.operators.keys import get_max_key, add_row_numbers
from starmart.plans import lines, lookups, schedule
from starmart.plans.audit import LoadCounts
from starmart.plans.dimension_loads import read_prior_batch_rows, count_rows_per_batch
from starmart.plans.intake import Intake
from starmart.plans.warehouse import Warehouse
from starmart.schemas import (
    FACT_ORDERS,
    FACT_RETURNS,
    OPEN_END_DATE,
    REJECTED_LINES,
    PENDING_ITEMS,
)
from starmart.session import run_concurrently
from starmart.sources.extracts import Sources
from starmart.sources.scratch import materialize
from starmart.sources.table import Table

ORDER_SOURCES = ("orders", "payments", "reviews")


def load_order_facts(warehouse: Warehouse, intake: Intake) -> dict[str, LoadCounts]:
    """Append the lines whose order id and item number no earlier batch loaded; quarantine rejected lines.

    An item that can't load is retried with every batch, to handle late-arriving orders and dimension members, and
    its line is quarantined by each batch that rejects it. A full load counts every rejected line as skipped; an
    extract load counts only those whose key is still not loaded.
    """
    sources = get_unloaded_sources(warehouse, intake)
    items_df = sources["order_items"]
    is_backlog = len(intake.batches) > 1
    only_small_orders = lines.has_only_small_orders(sources)
    is_order_missing = F.isnull("has_order")
    if is_backlog:
        resolved_df = _resolve_backlog(
            warehouse, sources, intake.load_dates, only_small_orders
        )
        is_skipped = F.expr("NOT tried_on <=> key_loaded_on")
    else:
        as_of = intake.load_dates[0] if intake.by_extract else OPEN_END_DATE
        resolved_df = _resolve_batch(
            warehouse,
            assign_single_batch(items_df, intake.batches[0]),
            sources,
            as_of,
            only_small_orders,
        )
        is_skipped = F.lit(True)
    validated_df = validate_dimension_keys(resolved_df, order=is_order_missing)
    counts, rejected_df = write_facts(
        warehouse, validated_df, intake.batch_ids, is_skipped & ~is_order_missing
    )
    is_orphan = F.col("reason") == "unknown_order"
    quarantine_df = rejected_df.where(~is_orphan)

    def update_pending_items() -> None:
        last_batch_id = intake.batch_ids[-1]
        pending_keys_df = quarantine_df.where(
            F.col("skipped") & (F.col("etl_batch_id") == last_batch_id)
        ).select(*lines.LINE_KEY)
        if intake.by_extract and not is_backlog:
            facts_df = (
                warehouse.read(FACT_ORDERS)
                .where(F.col("etl_batch_id") == last_batch_id)
                .select(*lines.LINE_KEY)
            )
            loaded_keys_df = sparse_join(
                facts_df, pending_keys_df, lines.LINE_KEY, "left_semi"
            ).distinct()
            pending_keys_df = materialize(
                spread_join(
                    pending_keys_df, loaded_keys_df, lines.LINE_KEY, "left_anti"
                )
            )
            counts[last_batch_id] = counts[last_batch_id]._replace(
                skipped=pending_keys_df.count()
            )
        orphan_keys_df = _find_orphan_item_keys(
            sources, rejected_df.where(is_orphan) if only_small_orders else None
        )
        _write_pending_items(
            warehouse, intake, items_df, pending_keys_df.union(orphan_keys_df)
        )

    run_concurrently(
        warehouse.spark,
        [
            partial(store_refused, warehouse, quarantine_df, intake.batch_ids),
            update_pending_items,
        ],
    )
    return counts


def resolve_dimension_keys(
    warehouse: Warehouse,
    items_df: DataFrame,
    sources: Sources,
    as_of: date = OPEN_END_DATE,
) -> DataFrame:
    """Build order lines from the items and `ORDER_SOURCES`, and look up the dimension keys valid on `as_of`.

    Order-level lookups run once per order, and product and seller lookups once per distinct pair, not per line.
    A line keeps a dimension's natural key only if no surrogate key was found for it.
    """
    only_small_orders = lines.has_only_small_orders(
        sources.replacing({"order_items": items_df})
    )
    return (
        _resolve_batch(warehouse, items_df, sources, as_of, only_small_orders)
        .where("has_order")
        .drop("has_order")
    )


def _resolve_batch(
    warehouse: Warehouse,
    items_df: DataFrame,
    sources: Sources,
    as_of: date,
    only_small_orders: bool,
) -> DataFrame:
    """Return the lines of `resolve_dimension_keys`, plus the orphan items that `lines.join_lines_and_metrics` keeps."""

    def with_item_keys(df: DataFrame) -> DataFrame:
        for entity in ("seller", "product"):
            df = lookups.with_member_key(df, warehouse, entity, as_of)
        return df

    headers_df = lookups.with_customer_key(
        lines.build_order_headers(sources["orders"]), warehouse, as_of
    )
    headers_df = lookups.with_order_date_keys(headers_df, warehouse)
    metrics_df = lookups.with_payment_type_key(
        lines.aggregate_order_metrics(sources["payments"], sources["reviews"]),
        warehouse,
    )
    items_df = look_up_by_distinct_keys(items_df, lines.ITEM_MEMBER_IDS, with_item_keys)
    for entity in ("seller", "product"):
        items_df = lookups.nullify_resolved_id(
            items_df, entity, F.isnotnull(f"{entity}_key")
        )
    headers_df = lookups.nullify_resolved_id(
        headers_df, "customer", F.isnotnull("customer_key")
    )
    return lines.join_lines_and_metrics(
        items_df, headers_df, metrics_df, sources["orders"], only_small_orders
    )


def validate_dimension_keys(
    resolved_df: DataFrame, **missing_refs: Column
) -> DataFrame:
    """Apply `lines.with_rejection_reason` after key lookup; `missing_refs` adds references that are checked first."""
    missing_refs |= {entity: F.isnull(f"{entity}_key") for entity in lines.MEMBERS}
    return lines.with_rejection_reason(
        resolved_df, missing_refs, lacks_day=F.isnull("order_purchase_date_key")
    )


def write_facts(
    warehouse: Warehouse,
    validated_df: DataFrame,
    batch_ids: Sequence[str],
    skips: Column,
) -> tuple[dict[str, LoadCounts], DataFrame]:
    """Write lines that passed `validate_dimension_keys` as these batches' facts; return counts and rejected lines.

    Rejected lines that match `skips` are marked `skipped`. Facts are written once, without a shuffle. Each task
    assigns surrogate keys from its own range, so keys have gaps but stay unique when a task is retried.
    """
    surrogate_key = F.monotonically_increasing_id() + F.lit(
        _get_max_fact_key(warehouse, batch_ids) + 1
    )
    keyed_df = validated_df.withColumns(
        {FACT_ORDERS.key: surrogate_key, "purchase_month": month_start("purchase_date")}
    )
    is_rejected = F.isnotnull("reason")
    observation = Observation()
    count_exprs = [
        F.count_if((F.col("etl_batch_id") == batch_id) & condition).alias(
            f"{name}_{batch_id}"
        )
        for batch_id in batch_ids
        for name, condition in (
            ("inserted", ~is_rejected),
            ("skipped", is_rejected & skips),
        )
    ]
    dimension_keys = (f"{entity}_key" for entity in lines.MEMBERS)
    rejected_record = F.when(
        is_rejected,
        F.struct(*REJECTED_LINES.columns, *dimension_keys, skips.alias("skipped")),
    )
    observed_df = keyed_df.observe(observation, *count_exprs).withColumn(
        "refusal", rejected_record
    )
    output_df = conform_to_schema(
        observed_df, FACT_ORDERS.stored_fields, also=["refusal"]
    )
    # Sort each file by month so that readers filtering on month can skip data using Parquet statistics.
    table = warehouse.table(FACT_ORDERS)
    rejected_df = table.replace_partitions_except(
        output_df, batch_ids, F.col("refusal"), sorted_by=["purchase_month"]
    )
    counts = observation.get
    return {
        batch_id: LoadCounts(
            counts[f"inserted_{batch_id}"], 0, counts[f"skipped_{batch_id}"]
        )
        for batch_id in batch_ids
    }, rejected_df


def store_refused(
    warehouse: Warehouse, refused: DataFrame, batch_ids: Sequence[str]
) -> None:
    """Quarantine the lines that `write_facts` rejected, with the natural keys of all their dimension members."""
    quarantine_df = (
        refused
        if refused.isEmpty()
        else lookups.with_member_ids(refused, warehouse, lines.MEMBERS)
    )
    warehouse.replace_partitions(REJECTED_LINES, quarantine_df, batch_ids)


def _get_max_fact_key(warehouse: Warehouse, batch_ids: Sequence[str]) -> int:
    """Return the max key of other batches. Keys increase across writes, so only their latest write is read."""
    writes = warehouse.table(FACT_ORDERS).latest_writes()
    max_keys = (
        get_max_key(facts_df.where(not_in_batches(batch_ids)), FACT_ORDERS.key)
        for facts_df in writes
    )
    return next(filter(None, max_keys), 0)


def get_unloaded_sources(warehouse: Warehouse, intake: Intake) -> Sources:
    """Return the items that aren't loaded yet, along with the source rows for their orders.

    Earlier orders, payments, reviews and facts are only pre-filtered to those orders, without a shuffle, so a few
    false positives may remain. Each result is materialized on first use, since a load reads it many times.
    """
    items_df = get_new_and_pending_items(warehouse, intake)
    order_sources = {name: intake.rows_so_far(name) for name in ORDER_SOURCES}
    loaded_df = read_prior_batch_rows(warehouse, FACT_ORDERS, intake).select(
        *lines.LINE_KEY
    )
    if loaded_df.isEmpty():
        return Sources.of(warehouse.spark, {"order_items": items_df, **order_sources})
    item_count = items_df.count()
    filter_tasks = (
        partial(might_match, items_df, keys, item_count)
        for keys in (["order_id"], lines.LINE_KEY)
    )
    order_filter, line_key_filter = run_concurrently(warehouse.spark, filter_tasks)
    loaded_keys_df = materialize(
        loaded_df.where(order_filter & line_key_filter).distinct()
    )
    filtered = {name: df.where(order_filter) for name, df in order_sources.items()}
    filtered["order_items"] = sparse_join(
        items_df, loaded_keys_df, lines.LINE_KEY, "left_anti"
    )
    return Sources(
        warehouse.spark,
        lambda name: (
            materialize(filtered[name], dense=True) if name in filtered else None
        ),
    )


def get_new_and_pending_items(warehouse: Warehouse, intake: Intake) -> DataFrame:
    """Return the latest load's pending items plus those received since, or all items if it left no pending list.

    In a full load, a resent item replaces the pending items with the same key.
    """
    items_df = intake.rows_so_far("order_items")
    pending_table = warehouse.table(PENDING_ITEMS)
    if intake.by_extract:
        watermark = max(
            (
                name
                for name in pending_table.partitions()
                if name < str(intake.load_dates[0])
            ),
            default=None,
        )
    else:
        watermark = _get_latest_full_load(pending_table, before=intake.batch_ids[0])
    if watermark is None:
        return items_df
    pending_df = (
        pending_table.read()
        .where(F.col("settled_through") == watermark)
        .drop("settled_through")
    )
    if intake.by_extract:
        return pending_df.unionByName(
            items_df.where(F.col("extract_date") > date.fromisoformat(watermark))
        )
    incoming_keys_df = items_df.select(*lines.LINE_KEY).distinct()
    return spread_join(
        pending_df, incoming_keys_df, lines.LINE_KEY, "left_anti", nulls_match=True
    ).unionByName(items_df)


def _get_latest_full_load(pending_table: Table, before: str) -> str | None:
    """Return the previous full load's batch id, scanning rows if a rollback compacted the table into one folder."""
    partitions = [
        name
        for name in pending_table.partitions()
        if name.startswith("batch") and name < before
    ]
    if partitions or not pending_table.exists():
        return max(partitions, default=None)
    prior_df = pending_table.read().where(
        f"settled_through LIKE 'batch%' AND settled_through < '{before}'"
    )
    return prior_df.agg(F.max("settled_through")).collect()[0][0]


def _find_orphan_item_keys(
    sources: Sources, unmatched_df: DataFrame | None
) -> DataFrame:
    """Return the keys of items with no order. Order ids are compared only if the line join gave no `unmatched_df`."""
    keys_df = sources["order_items"].select(*lines.LINE_KEY)
    if unmatched_df is not None:
        return materialize(
            keys_df.where("order_id IS NULL")
            .union(unmatched_df.select(*lines.LINE_KEY))
            .distinct()
        )
    missing_ids_df = materialize(
        find_missing_keys(keys_df, sources["orders"], "order_id")
    )
    return materialize(
        sparse_join(
            keys_df, missing_ids_df, "order_id", "left_semi", nulls_match=True
        ).distinct()
    )


def _write_pending_items(
    warehouse: Warehouse, intake: Intake, items_df: DataFrame, keys_df: DataFrame
) -> None:
    """Store the items with these keys for the next batch to retry, unless their key is loaded by then."""
    pending_df = sparse_join(
        items_df, keys_df, lines.LINE_KEY, "left_semi", nulls_match=True
    )
    watermark = str(intake.load_dates[-1]) if intake.by_extract else intake.batch_ids[0]
    warehouse.replace_partitions(
        PENDING_ITEMS,
        pending_df.withColumn("settled_through", F.lit(watermark)),
        [watermark],
    )


def _resolve_backlog(
    warehouse: Warehouse,
    sources: Sources,
    load_dates: list[date],
    only_small_orders: bool,
) -> DataFrame:
    """Build the lines for several daily batches in one pass, with one row per line and attempt date (`tried_on`).

    A line is attempted from the day both its item and order have arrived until its key is loaded. Timelines of keys
    and metrics are attached to items and orders before the join, so the lines themselves are never shuffled.
    """
    start_date = load_dates[0]
    end_date = load_dates[-1]
    timeline_dfs = (
        lookups.build_key_timelines(warehouse, entity, start_date, end_date)
        for entity in lines.MEMBERS
    )
    materialized_dfs = run_concurrently(
        warehouse.spark, (partial(materialize, df, dense=True) for df in timeline_dfs)
    )
    timelines = dict(zip(lines.MEMBERS, materialized_dfs))
    headers_df = lookups.with_order_date_keys(
        lines.build_order_headers(sources["orders"]), warehouse
    )
    items_df, headers_df = schedule.with_ready_dates(
        sources["order_items"],
        headers_df,
        timelines,
        F.isnotnull("order_purchase_date_key"),
        per_key=not only_small_orders,
    )
    items_df = _nullify_unneeded_values(items_df, "extract_date", "seller", "product")
    headers_df = _nullify_unneeded_values(headers_df, "order_extract_date", "customer")
    if only_small_orders:
        items_df, headers_df = schedule.with_earliest_ready_date(items_df, headers_df)
    metrics_df = lines.build_metric_timelines(
        sources["payments"], sources["reviews"], start_date, only_small_orders
    )
    joined_df = lines.join_lines_and_metrics(
        items_df, headers_df, metrics_df, sources["orders"], only_small_orders
    )
    attempt_dates = F.filter(
        F.lit(load_dates),
        lambda day: day.between(
            F.col("seen_on"), F.coalesce("key_loaded_on", F.lit(end_date))
        ),
    )
    attempt_dates = F.when(F.col("has_order"), attempt_dates).otherwise(
        F.lit([end_date])
    )
    attempts_df = schedule.with_load_schedule(joined_df, start_date).withColumn(
        "tried_on", F.explode(attempt_dates)
    )
    dimension_keys = (f"{entity}_key" for entity in lines.MEMBERS)
    key_exprs = {
        key: F.coalesce(key, timeline_entry_as_of(f"{key}s", "tried_on")[key])
        for key in dimension_keys
    }
    resolved_df = attempts_df.withColumns(
        {**key_exprs, "figures": timeline_entry_as_of("figures", "tried_on")}
    ).select("*", "figures.*")
    flattened_df = resolved_df.drop(
        "figures", "since", *(f"{entity}_keys" for entity in lines.MEMBERS)
    )
    return lookups.with_payment_type_key(
        assign_daily_batches(flattened_df, "tried_on"), warehouse
    )


def _nullify_unneeded_values(
    df: DataFrame, arrival_date_col: str, *entities: str
) -> DataFrame:
    """Null out values that no load attempt needs, given that a row is never attempted before it arrives.

    These are the natural key of a member that existed by then, and a timeline with no later changes, which is
    replaced by a single key.
    """
    for entity in entities:
        key_col = f"{entity}_key"
        timeline_col = f"{entity}_keys"
        latest_entry = F.array_max(timeline_col)
        is_final = latest_entry["since"] <= F.col(arrival_date_col)
        df = df.withColumns(
            {
                key_col: F.when(is_final, latest_entry[key_col]),
                timeline_col: F.when(~is_final, F.col(timeline_col)),
            }
        )
        df = lookups.nullify_resolved_id(
            df, entity, F.col(f"{entity}_arrived") <= F.col(arrival_date_col)
        )
    return df


def derive_returns(facts_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Build a return record for each cancelled fact, without assigning a surrogate key."""
    base_cols = (
        "order_key",
        "order_id",
        "customer_key",
        "product_key",
        "review_score",
        "etl_loaded_at",
        "etl_batch_id",
    )
    return facts_df.where(is_canceled()).selectExpr(
        *base_cols, "price AS original_price", *extra_cols
    )


def load_returns(warehouse: Warehouse, intake: Intake) -> dict[str, LoadCounts]:
    """Insert a return for each cancelled fact in these batches. Orders have no cancellation date or reason."""
    facts_df = warehouse.read(FACT_ORDERS).where(
        F.col("etl_batch_id").isin(intake.batch_ids)
    )
    max_key = get_max_key(
        read_prior_batch_rows(warehouse, FACT_RETURNS, intake), FACT_RETURNS.key
    )
    returns_df = add_row_numbers(
        derive_returns(facts_df).hint("rebalance"), FACT_RETURNS.key, after=max_key
    )
    enforce(returns_df, FACT_RETURNS)
    warehouse.replace_partitions(FACT_RETURNS, returns_df, intake.batch_ids)
    return {
        batch_id: LoadCounts(inserted=row_count)
        for batch_id, row_count in count_rows_per_batch(returns_df).items()
    }
