"""Entry points for loading sources into a stored warehouse.

A table load is complete once its success is recorded in the audit log, which is written after the table. The next
run repeats unlogged loads and skips logged ones. Loads are therefore idempotent: to recover from any failure,
resubmit the same batch.
"""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import functions as F

from starmart.batch import Batch
from starmart.plans import audit, dimension_loads, fact_loads, summaries
from starmart.plans.audit import LoadCounts, AuditEntry
from starmart.plans.dimension_loads import Step
from starmart.plans.intake import Intake
from starmart.plans.warehouse import Warehouse
from starmart.quality import gate
from starmart.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PAYMENT_TYPE,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_ORDERS,
    FACT_RETURNS,
    MONTHLY_SUMMARY,
    TableSpec,
)
from starmart.session import attempt_concurrently
from starmart.sources.extracts import Sources
from starmart.sources.scratch import freeing_intermediates

log = logging.getLogger(__name__)

Steps = Mapping[TableSpec, Step]

DIMENSION_STEPS: Steps = {
    DIM_DATE: dimension_loads.load_calendar,
    DIM_PAYMENT_TYPE: dimension_loads.load_payment_types,
    DIM_SELLER: dimension_loads.load_sellers,
    DIM_CUSTOMER: dimension_loads.merge_customers,
    DIM_PRODUCT: dimension_loads.merge_products,
}
FACT_STEPS: Steps = {FACT_ORDERS: fact_loads.load_order_facts}
STAR_STEPS: Steps = {**DIMENSION_STEPS, **FACT_STEPS}

# Optional steps, to be merged into `STAR_STEPS` with the | operator.
GROWING_CALENDAR_STEPS: Steps = {DIM_DATE: dimension_loads.load_growing_calendar}
RETURNS_STEPS: Steps = {FACT_RETURNS: fact_loads.load_returns}
SUMMARY_STEPS: Steps = {MONTHLY_SUMMARY: summaries.refresh_monthly_summary}

# Limits row size: in a pass, each order line holds an entry per batch that changed its customer, product or payments.
MAX_BATCHES_PER_PASS = 32


class OutOfOrderBatchError(ValueError):
    """A new batch is older than one that is already loaded."""


class BatchIdConflictError(ValueError):
    """A new batch's id collides with that of another batch loaded in the same minute."""


class SkippedExtractError(ValueError):
    """An extract was submitted before an earlier one was loaded."""


def full_load(
    warehouse: Warehouse,
    sources: Sources,
    batch: Batch,
    steps: Steps = STAR_STEPS,
    strict: bool = False,
) -> None:
    """Load all source rows as one batch."""
    warehouse.create()
    run_steps(warehouse, Intake.whole(sources, batch), steps, strict)


def load_extract(
    warehouse: Warehouse,
    sources: Sources,
    extract_date: date,
    steps: Steps = STAR_STEPS,
    strict: bool = False,
    extract_dates: Sequence[date] | None = None,
) -> None:
    """Load one daily extract. The sources must still contain earlier extracts, which late-arriving items reference.

    Raises if this would skip an extract, since that extract could never be loaded afterwards. Callers that have
    already listed all `extract_dates` can pass them to avoid rescanning the sources for each date.
    """
    validate_no_extract_gap(warehouse, sources, extract_date, steps, extract_dates)
    warehouse.create()
    run_steps(warehouse, Intake.extracts(sources, [extract_date]), steps, strict)


def catch_up(
    warehouse: Warehouse,
    sources: Sources,
    since: date = date.min,
    end_date: date = date.max,
    steps: Steps = STAR_STEPS,
    strict: bool = False,
) -> None:
    """Backfill all unloaded extracts in an inclusive date range. After a `full_load`, start after the dates it covered.

    Each extract remains a separate batch, with the same rows, quarantine and audit entries as under `load_extract`.
    However, each dimension is written once for the whole range, and the facts once per `MAX_BATCHES_PER_PASS`.
    """
    warehouse.create()
    extract_dates = [day for day in sources.extract_dates() if since <= day <= end_date]
    run_steps(warehouse, Intake.extracts(sources, extract_dates), steps, strict)


def run_steps(
    warehouse: Warehouse, intake: Intake, steps: Steps, strict: bool = False
) -> None:
    """Run the steps not yet logged for these batches: dimensions, then facts, then tables derived from facts.

    A lenient load quarantines invalid rows. A `strict` load processes one batch at a time, and stops before the first
    batch containing a row that would violate a constraint, given the warehouse state at that point.
    """
    for chunk in intake.in_parts(1) if strict else [intake]:
        pending = get_pending_steps(warehouse, chunk, steps)
        if strict and pending:
            gate.require_clean(warehouse, pending, steps)
        _run_pending_steps(warehouse, pending, steps)


def _run_pending_steps(
    warehouse: Warehouse, pending: Mapping[TableSpec, Intake], steps: Steps
) -> None:
    _run_parallel_steps(
        warehouse,
        {spec: intake for spec, intake in pending.items() if spec in DIMENSION_STEPS},
        steps,
    )
    if FACT_ORDERS in pending:
        for chunk in pending[FACT_ORDERS].in_parts(MAX_BATCHES_PER_PASS):
            _run_parallel_steps(warehouse, {FACT_ORDERS: chunk}, steps)
    _run_parallel_steps(
        warehouse,
        {spec: intake for spec, intake in pending.items() if spec not in STAR_STEPS},
        steps,
    )


def validate_no_extract_gap(
    warehouse: Warehouse,
    sources: Sources,
    target_date: date,
    steps: Steps,
    extract_dates: Sequence[date] | None = None,
) -> None:
    """Raise if the sources contain an extract between the last one loaded into the star schema and `target_date`."""
    latest = dict(
        audit.get_active_loads(warehouse)
        .groupBy("table_name")
        .agg(F.max("run_at").cast("date"))
        .collect()
    )
    loaded_through = min(
        (latest.get(spec.name, date.min) for spec in steps if spec in STAR_STEPS),
        default=target_date,
    )
    if (target_date - loaded_through).days <= 1:
        return
    if extract_dates is None:
        extract_dates = sources.extract_dates(after=loaded_through, before=target_date)
    if skipped := [day for day in extract_dates if loaded_through < day < target_date]:
        raise SkippedExtractError(
            f"the extract of {min(skipped)} must be loaded before that of {target_date}; see catch_up"
        )


def get_pending_steps(
    warehouse: Warehouse, intake: Intake, steps: Steps
) -> dict[TableSpec, Intake]:
    """Map each table with pending work to its unloaded batches. Raises on a conflicting or out-of-order batch."""
    if not intake.batches:
        return {}
    loaded_ids = defaultdict(set)
    load_times = {batch.id: batch.loaded_at for batch in intake.batches}
    for row in (
        audit.get_active_loads(warehouse)
        .where(F.col("batch_id") >= intake.batch_ids[0])
        .collect()
    ):
        if load_times.get(row.batch_id, row.run_at) != row.run_at:
            raise BatchIdConflictError(
                f"{row.batch_id} was loaded at {row.run_at}; pass that time, or a later minute"
            )
        loaded_ids[row.table_name].add(row.batch_id)
    pending = {}
    for spec in steps:
        remaining = intake.excluding(loaded_ids[spec.name])
        if not remaining.batches:
            continue
        latest = max(loaded_ids[spec.name], default="")
        if remaining.batch_ids[0] < latest:
            raise OutOfOrderBatchError(
                f"{remaining.batch_ids[0]} is older than {latest}, which {spec.name} already has"
            )
        pending[spec] = remaining
    return pending


@freeing_intermediates()
def _run_parallel_steps(
    warehouse: Warehouse, pending: Mapping[TableSpec, Intake], steps: Steps
) -> None:
    """Run independent steps concurrently, record each outcome in the audit log, and raise the first failure."""
    actions = (
        partial(steps[spec], warehouse, intake) for spec, intake in pending.items()
    )
    futures = attempt_concurrently(warehouse.spark, actions)
    entries = []
    for (spec, intake), future in zip(pending.items(), futures):
        error = future.exception()
        for batch in intake.batches:
            if error:
                entry = AuditEntry(
                    batch,
                    spec.name,
                    status=audit.FAILED,
                    notes=f"{type(error).__name__}: {error}",
                )
            else:
                entry = AuditEntry(
                    batch, spec.name, future.result().get(batch.id, LoadCounts())
                )
            log.info("%s %s: %s, %s", batch.id, spec.name, entry.status, entry.counts)
            entries.append(entry)
    audit.append_entries(warehouse, entries)
    for future in futures:
        future.result()
