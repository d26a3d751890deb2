"""Streaming loads into staging and the warehouse. Each reuses its batch load's logic for every micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.joins import sparse_join, union_all
from starmart.operators.key_filter import might_match
from starmart.plans import fact_loads
from starmart.plans.dimension_loads import to_quarantine_records
from starmart.plans.intake import Intake
from starmart.plans.loader import DIMENSION_STEPS, get_pending_steps, run_steps
from starmart.plans.staging import Staging
from starmart.plans.warehouse import Warehouse
from starmart.schemas import DIM_CUSTOMER, REJECTED_CUSTOMERS, SOURCE_COLUMNS
from starmart.session import run_concurrently
from starmart.sources.drop import Drop
from starmart.sources.extracts import Sources
from starmart.sources.records import ORIGIN_COLUMNS, good_rows, validate
from starmart.sources.scratch import materialize
from starmart.sources.table import Table
from starmart.streaming.runner import start
from starmart.streaming.state import OrderLookup

MAX_FILES_PER_TRIGGER = 10_000


def _with_etl_metadata(df: DataFrame, batch_id: str) -> DataFrame:
    return df.withColumns(
        {"etl_loaded_at": F.localtimestamp(), "etl_batch_id": F.lit(batch_id)}
    )


def get_stream_staging_table(staging: Staging, source: str) -> Table:
    """Return the staging table that `stage_files` appends a source's records to."""
    columns = {
        **SOURCE_COLUMNS[source],
        **ORIGIN_COLUMNS,
        "etl_loaded_at": "timestamp_ntz",
        "etl_batch_id": "string",
    }
    return Table(
        staging.spark, f"{staging.root}/streamed/{source}", columns, "etl_batch_id"
    )


def stage_files(
    drop: Drop, source: str, staging: Staging, trigger_interval: str | None = None
) -> StreamingQuery:
    """Stage each new source file once using the declared schema, and quarantine invalid records."""
    schema = SOURCE_COLUMNS[source]

    def process_batch(new_files: DataFrame, micro_batch: str) -> None:
        batch_id = f"{source}_{micro_batch}"
        records = materialize(validate(drop.arrived_records(source, new_files), schema))
        valid_df = good_rows(records, source, schema)
        run_concurrently(
            staging.spark,
            [
                lambda: get_stream_staging_table(staging, source).replace_partitions(
                    _with_etl_metadata(valid_df, batch_id), [batch_id]
                ),
                lambda: staging.set_aside(records, batch_id),
            ],
        )

    return start(
        drop.watch(source, MAX_FILES_PER_TRIGGER),
        f"{staging.root}/checkpoints/{source}",
        process_batch,
        trigger_interval,
    )


def merge_customer_stream(
    extracts: DataFrame,
    warehouse: Warehouse,
    geolocation: DataFrame | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Merge customer extracts into the dimension history. Extracts must arrive complete and in chronological order.

    Each extract is logged as a batch and its row IDs are recorded. Redelivered rows are therefore skipped, while new
    rows for an already merged extract are quarantined as ``extract_closed``.
    """
    steps = {DIM_CUSTOMER: DIMENSION_STEPS[DIM_CUSTOMER]}
    key_columns = {"row_id": "bigint", "extract_date": "date"}
    merged_keys = Table(
        warehouse.spark,
        f"{warehouse.root}/streams/merged_customers",
        key_columns,
        "extract_date",
    )

    def process_batch(customers: DataFrame, micro_batch: str) -> None:
        intake = Intake.extracts(
            Sources.of(
                warehouse.spark, {"customers": customers, "geolocation": geolocation}
            )
        )
        pending_days = [
            day
            for pending in get_pending_steps(warehouse, intake, steps).values()
            for day in pending.load_dates
        ]
        if closed_days := set(intake.load_dates) - set(pending_days):
            closed_df, seen_keys = (
                df.where(F.col("extract_date").isin(closed_days))
                for df in (customers, merged_keys.read())
            )
            late_df = _with_etl_metadata(
                closed_df.join(seen_keys, list(key_columns), "left_anti"), micro_batch
            )
            rejected_df = to_quarantine_records(
                late_df, "customer", F.lit("extract_closed")
            )
            warehouse.replace_partitions(REJECTED_CUSTOMERS, rejected_df, [micro_batch])
        if pending_days:
            merged_keys.replace_partitions(
                customers.where(F.col("extract_date").isin(pending_days)).select(
                    *key_columns
                )
            )
            run_steps(warehouse, intake, steps)

    return start(
        extracts,
        f"{warehouse.root}/checkpoints/dim_customer",
        process_batch,
        trigger_interval,
    )


def load_items(
    items: DataFrame,
    sources: Sources,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Load order items as facts, joining them to the orders in `sources` and the dimensions as of processing time.

    Items with no matching order are quarantined along with the other rejected lines.
    """
    lookup_root = f"{warehouse.root}/streams"
    lookups = {
        name: OrderLookup(sources[name], f"{lookup_root}/{name}")
        for name in fact_loads.ORDER_SOURCES
    }

    def process_batch(new_items: DataFrame, batch_id: str) -> None:
        batch_df = _with_etl_metadata(new_items, batch_id).withColumn(
            "load_date", F.current_date()
        )
        order_ids = materialize(new_items.select("order_id").distinct())
        order_id_filter = might_match(order_ids, ["order_id"])
        order_sources = {
            name: lookup.holding(order_ids).where(order_id_filter)
            for name, lookup in lookups.items()
        }
        known_ids = order_sources["orders"].select("order_id").distinct()
        unmatched_ids = materialize(order_ids.join(known_ids, "order_id", "left_anti"))
        orphan_items = sparse_join(
            batch_df, unmatched_ids, "order_id", "left_semi", nulls_match=True
        )
        resolved_df = union_all(
            [
                fact_loads.resolve_dimension_keys(
                    warehouse, batch_df, Sources.of(warehouse.spark, order_sources)
                ),
                orphan_items,
            ]
        )
        validated_df = fact_loads.validate_dimension_keys(
            resolved_df, order=F.isnull("order_extract_date")
        )
        _, rejected_df = fact_loads.write_facts(
            warehouse, validated_df, [batch_id], skips=F.lit(True)
        )
        fact_loads.store_refused(warehouse, rejected_df, [batch_id])

    return start(
        items,
        f"{warehouse.root}/checkpoints/fact_orders",
        process_batch,
        trigger_interval,
    )
