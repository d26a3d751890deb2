"""End-to-end pipeline from a folder of CSV files to the stored reports."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.batch import Batch
from starmart.operators.joins import spread_join
from starmart.plans import audit, fact_loads, lines
from starmart.plans.intake import Intake
from starmart.plans.loader import STAR_STEPS, Steps, get_pending_steps, run_steps
from starmart.plans.publishing import write_reports
from starmart.plans.staging import Staging
from starmart.plans.warehouse import Warehouse
from starmart.schemas import DROP_ARCHIVE, FACT_ORDERS, SOURCE_COLUMNS
from starmart.session import run_concurrently
from starmart.sources.drop import Drop, Manifest
from starmart.sources.extracts import Sources
from starmart.sources.records import MAX_COLUMNS
from starmart.sources.scratch import freeing_intermediates, materialize

log = logging.getLogger(__name__)


@freeing_intermediates()
def run_drop(
    spark: SparkSession,
    drop_folder: str,
    warehouse_root: str,
    load_time: datetime,
    manifest: Manifest | None = None,
    steps: Steps = STAR_STEPS,
    strict: bool = False,
    max_columns: int = MAX_COLUMNS,
) -> Warehouse:
    """Stage a drop, load it into the warehouse as one batch and write the six standard reports.

    A drop may be a full snapshot or incremental, and an item may arrive in an earlier or later drop than its order.
    A batch that is older than a loaded one, or falls in the same minute, is rejected before anything is staged.
    """
    batch = Batch(load_time)
    warehouse = Warehouse(spark, warehouse_root)
    staging = Staging(spark, f"{warehouse.root}/staging")
    if get_pending_steps(warehouse, Intake.whole(staging.sources(), batch), steps):
        drop = Drop(spark, drop_folder, manifest)
        run_concurrently(
            spark,
            [
                partial(staging.stage, drop, batch, max_columns=max_columns),
                warehouse.create,
            ],
        )
        _load_staged(warehouse, staging, batch, steps, strict)
    else:
        log.warning("%s is loaded already, so %s isn't read", batch.id, drop_folder)
    write_reports(warehouse)
    return warehouse


def _load_staged(
    warehouse: Warehouse, staging: Staging, batch: Batch, steps: Steps, strict: bool
) -> None:
    loads_df = audit.get_active_loads(warehouse).where(
        f"table_name = '{FACT_ORDERS.name}' AND batch_id < '{batch.id}'"
    )
    has_prior_drop = warehouse.table(DROP_ARCHIVE["orders"]).exists()
    latest_batch_id = has_prior_drop and loads_df.agg(F.max("batch_id")).first()[0]
    staged = staging.sources(loaded_through=latest_batch_id or "")
    sources = (
        _with_earlier_drops(warehouse, staged, batch, loads_df)
        if latest_batch_id
        else staged
    )

    def archive_source(source: str) -> None:
        warehouse.replace_partitions(
            DROP_ARCHIVE[source], batch.stamp(staged[source]), [batch.id]
        )

    run_concurrently(
        warehouse.spark, (partial(archive_source, source) for source in DROP_ARCHIVE)
    )
    run_steps(warehouse, Intake.whole(sources, batch), steps, strict)


def _with_earlier_drops(
    warehouse: Warehouse, staged: Sources, batch: Batch, loads_df: DataFrame
) -> Sources:
    """Extend the staged sources with the given loads' archived rows for the orders of new and pending items.

    An order's rows come from the latest drop that contains it. Payments and reviews accumulate across drops, and
    resent ones are deduplicated.
    """
    items_df = fact_loads.get_new_and_pending_items(
        warehouse, Intake.whole(staged, batch)
    )
    order_ids_df = materialize(items_df.select("order_id").distinct())
    source_dfs = {source: staged[source] for source in SOURCE_COLUMNS}
    for source, spec in DROP_ARCHIVE.items():
        archived_df = spread_join(
            warehouse.read(spec),
            loads_df.selectExpr("batch_id AS etl_batch_id"),
            "etl_batch_id",
        )
        combined_df = lines.of_orders(archived_df, order_ids_df).union(
            batch.stamp(staged[source]).select(*spec.columns)
        )
        source_dfs[source] = materialize(
            _filter_to_latest_drop(combined_df)
            if source == "orders"
            else _deduplicate_across_drops(combined_df, source)
        )
    return Sources.of(warehouse.spark, source_dfs)


def _filter_to_latest_drop(orders_df: DataFrame) -> DataFrame:
    latest_df = orders_df.groupBy("order_id").agg(
        F.max("etl_batch_id").alias("etl_batch_id")
    )
    return spread_join(
        orders_df, latest_df, latest_df.columns, "left_semi", nulls_match=True
    ).drop("etl_batch_id")


def _deduplicate_across_drops(df: DataFrame, source: str) -> DataFrame:
    """For each distinct row, keep only the copies from the drop that contains it most often."""
    columns = list(SOURCE_COLUMNS[source])
    grouped_counts = df.groupBy(*columns, "etl_batch_id").count().groupBy(*columns)
    top_batch_df = grouped_counts.agg(
        F.max(F.struct("count", "etl_batch_id"))["etl_batch_id"].alias("etl_batch_id")
    )
    return spread_join(
        df, top_batch_df, top_batch_df.columns, "left_semi", nulls_match=True
    ).drop("etl_batch_id")
