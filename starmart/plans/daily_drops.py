"""Load one incremental CSV drop per day as that day's extract.

Unlike in `starmart.plans.end_to_end`, a row that appears in two drops counts twice, as it would in two extracts.
"""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from starmart.batch import Batch
from starmart.plans import audit, loader
from starmart.plans.intake import Intake
from starmart.plans.staging import Staging
from starmart.plans.warehouse import Warehouse
from starmart.schemas import DAILY_ARCHIVE, DATED_SOURCES, DROP_RECEIPTS
from starmart.session import run_concurrently
from starmart.sources.drop import Drop, Manifest
from starmart.sources.extracts import Sources
from starmart.sources.literals import create_literal_df
from starmart.sources.scratch import freeing_intermediates

log = logging.getLogger(__name__)


@freeing_intermediates()
def load_daily_drop(
    spark: SparkSession,
    drop_folder: str,
    warehouse_root: str,
    load_time: datetime,
    manifest: Manifest | None = None,
    steps: loader.Steps = loader.STAR_STEPS,
) -> Warehouse:
    """Stage a drop and load it as the batch for the date of `load_time`. Earlier drops' files aren't needed.

    A line loads once its item, order and dimension members have all arrived, with the payments and reviews received
    so far. A drop is identified by the names and contents of its files: resending a loaded drop on any day is a
    no-op, and an interrupted load is resumed. A new drop is rejected before staging if its date already has a batch,
    precedes a loaded batch or follows an incomplete one.
    """
    warehouse = Warehouse(spark, warehouse_root)
    drop = Drop(spark, drop_folder, manifest)
    staging = Staging(spark, f"{warehouse.root}/staging")
    fingerprint = drop.fingerprint()
    batch = _resolve_drop_batch(
        warehouse, fingerprint, Batch.of_extract(load_time.date())
    )
    existing_sources = _with_archive(warehouse, staging.sources())
    if not loader.get_pending_steps(
        warehouse, Intake.extracts(existing_sources, [batch.load_date]), steps
    ):
        log.warning("%s is loaded already, as %s", drop_folder, batch.id)
        return warehouse
    loader.validate_no_extract_gap(warehouse, existing_sources, batch.load_date, steps)

    receipt_df = create_literal_df(
        spark,
        [[fingerprint, batch.load_date, batch.id]],
        warehouse.table(DROP_RECEIPTS).columns,
    )
    write_receipt = partial(
        warehouse.replace_partitions, DROP_RECEIPTS, receipt_df, [batch.id]
    )
    report, *_ = run_concurrently(
        spark, [partial(staging.stage, drop, batch), warehouse.create, write_receipt]
    )
    staged = staging.sources().without(
        *(source for source in DATED_SOURCES if source not in report.staged)
    )

    def archive_source(source: str) -> None:
        warehouse.replace_partitions(
            DAILY_ARCHIVE[source], batch.stamp(staged[source]), [batch.id]
        )

    run_concurrently(
        spark, (partial(archive_source, source) for source in DAILY_ARCHIVE)
    )
    loader.run_steps(
        warehouse,
        Intake.extracts(_with_archive(warehouse, staged), [batch.load_date]),
        steps,
    )
    return warehouse


def _resolve_drop_batch(
    warehouse: Warehouse, fingerprint: str, proposed_batch: Batch
) -> Batch:
    """Return the batch that partly or fully loaded this drop, or else the proposed batch, which must be unused."""
    used_ids_df = audit.get_active_loads(warehouse).selectExpr(
        "batch_id AS etl_batch_id"
    )
    receipts_df = warehouse.read(DROP_RECEIPTS).where(
        F.col("fingerprint") == fingerprint
    )
    if prior_receipt := receipts_df.join(
        used_ids_df, "etl_batch_id", "left_semi"
    ).first():
        return Batch.of_extract(prior_receipt.load_date)
    if not used_ids_df.where(F.col("etl_batch_id") == proposed_batch.id).isEmpty():
        raise loader.BatchIdConflictError(
            f"{proposed_batch.id} was loaded from other files"
        )
    return proposed_batch


def _with_archive(warehouse: Warehouse, staged: Sources) -> Sources:
    """Combine the staged members, geolocation and categories with all drops' orders, items, payments and reviews."""
    archived = {
        source: warehouse.read(spec).drop("etl_batch_id")
        for source, spec in DAILY_ARCHIVE.items()
    }
    return staged.replacing(archived)
