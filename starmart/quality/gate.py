"""Strict data quality gate: one invalid row rejects its table's whole batch, as database constraints would."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starmart.batch import Batch
from starmart.operators.constraints import ConstraintViolation
from starmart.operators.joins import union_all
from starmart.plans import audit
from starmart.plans.audit import LoadCounts, AuditEntry
from starmart.plans.dimension_loads import (
    Step,
    read_prior_batch_rows,
    will_add_calendar_date,
)
from starmart.plans.fact_loads import get_unloaded_sources
from starmart.plans.intake import Intake
from starmart.plans.lines import (
    MEMBERS,
    validate_lines,
    validate_source_lines,
    build_order_headers,
)
from starmart.plans.lookups import with_date_keys
from starmart.plans.members import (
    deduplicate_sellers,
    flag_seller_conflicts,
    get_known_sellers,
)
from starmart.plans.warehouse import Warehouse
from starmart.quality.checks import build_limit_rules
from starmart.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PAYMENT_TYPE,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_ORDERS,
    TableSpec,
)
from starmart.session import run_concurrently
from starmart.sources.extracts import Sources
from starmart.sources.scratch import freeing_intermediates, materialize
from starmart.sources.table import Table

# Maps each gated table to the source whose size limits apply to it.
GATED_TABLE_SOURCES = {
    DIM_PAYMENT_TYPE: "payments",
    DIM_SELLER: "sellers",
    DIM_CUSTOMER: "customers",
    DIM_PRODUCT: "products",
    FACT_ORDERS: "orders",
}


def validate_candidate_rows(sources: Sources, spec: TableSpec) -> DataFrame:
    """Return a table's candidate rows from all extracts, with the first validation failure, if any, in `fault`."""
    if spec is FACT_ORDERS:
        return _with_failure_reason(sources, spec, validate_source_lines(sources))
    if spec is DIM_SELLER:
        return _with_failure_reason(
            sources,
            spec,
            flag_seller_conflicts(sources["sellers"], get_known_sellers(sources)),
        )
    return _with_failure_reason(sources, spec)


def _with_failure_reason(
    sources: Sources, spec: TableSpec, validated_df: DataFrame | None = None
) -> DataFrame:
    """Add the `fault` column. Lines and sellers require `validated_df`, already checked against the known members."""
    df, limit_rules = build_limit_rules(sources, GATED_TABLE_SOURCES[spec])
    reasons: list[Column] = [
        F.when(is_oversized, f"oversized_{name}")
        for name, is_oversized in limit_rules.items()
    ]
    if spec is FACT_ORDERS:
        reasons.append(F.expr("CASE WHEN fatal THEN reason END"))
    elif spec is not DIM_PAYMENT_TYPE:
        reasons.append(F.when(F.isnull(spec.columns[1]), "null_id"))
    if spec is DIM_SELLER:
        reasons.append(F.when(F.col("conflicts"), "conflicting_address"))
    return (df if validated_df is None else validated_df).withColumn(
        "fault", F.coalesce(*reasons)
    )


def compute_gate_results(validated: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Aggregate `validate_candidate_rows` outputs into a status and `faults` summary per table and extract."""
    combined = union_all(
        df.selectExpr(f"'{spec.name}' AS table_name", "extract_date", "fault")
        for spec, df in validated.items()
    )
    return (
        combined.groupBy("table_name", "extract_date", "fault")
        .count()
        .groupBy("table_name", "extract_date")
        .agg(
            F.sum("count").alias("rows_checked"),
            F.expr("sum(IF(fault IS NULL, 0, count)) AS bad_rows"),
            F.when(F.count("fault") > 0, audit.FAILED)
            .otherwise(audit.SUCCESS)
            .alias("status"),
            F.expr(
                "array_join(array_sort(collect_list(fault || ': ' || count)), ', ') AS faults"
            ),
        )
    )


def released_table(warehouse: Warehouse, spec: TableSpec) -> Table:
    return Table(warehouse.spark, f"{warehouse.root}/released/{spec.short_name}")


def release_passing_extracts(warehouse: Warehouse, sources: Sources) -> DataFrame:
    """Validate every extract, write those that pass to the released tables, then log and return all results."""
    validated = {
        spec: validate_candidate_rows(sources, spec) for spec in GATED_TABLE_SOURCES
    }
    results_df = materialize(compute_gate_results(validated))
    results = sorted(results_df.collect())

    def write_passing_rows(spec: TableSpec) -> None:
        passing_dates = [
            row.extract_date
            for row in results
            if row.table_name == spec.name and not row.bad_rows
        ]
        released_table(warehouse, spec).replace(
            validated[spec]
            .where(F.col("extract_date").isin(passing_dates))
            .drop("fault")
        )

    run_concurrently(
        warehouse.spark,
        (partial(write_passing_rows, spec) for spec in GATED_TABLE_SOURCES),
    )
    audit.append_entries(
        warehouse,
        (
            _build_audit_entry(Batch.of_extract(row.extract_date), row)
            for row in results
        ),
    )
    return results_df


@freeing_intermediates()
def require_clean(
    warehouse: Warehouse,
    pending: Mapping[TableSpec, Intake],
    steps: Mapping[TableSpec, Step],
) -> None:
    """Log a failure and raise if any row in the single pending batch would violate a constraint.

    Rows are validated against the stored tables plus this batch's additions, never against later extracts. All
    order lines that the batch will try to load are checked, including those deferred by earlier batches.
    """
    intake = next(iter(pending.values()))

    def get_known_members(spec: TableSpec, incoming: DataFrame) -> DataFrame:
        stored = (
            read_prior_batch_rows(warehouse, spec, intake)
            if spec in pending
            else warehouse.read_stored(spec)
        )
        stored = stored.select(*incoming.columns)
        return (
            stored.union(incoming.join(stored, incoming.columns[0], "left_anti"))
            if spec in pending
            else stored
        )

    def validate_table(spec: TableSpec) -> DataFrame:
        if spec is DIM_SELLER:
            sellers = intake.new_rows("sellers")
            flagged_sellers = flag_seller_conflicts(
                sellers, get_known_members(spec, deduplicate_sellers(sellers))
            )
            return _with_failure_reason(intake.sources, spec, flagged_sellers)
        if spec is not FACT_ORDERS:
            return intake.of_these_batches(_with_failure_reason(intake.sources, spec))
        arrivals = {}
        for member, dimension in zip(MEMBERS, (DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER)):
            ids = get_known_members(
                dimension,
                intake.new_rows(f"{member}s").select(f"{member}_id").distinct(),
            )
            arrivals[member] = ids.distinct().withColumn("arrived", F.lit(True))
        sources = get_unloaded_sources(warehouse, intake)
        headers = with_date_keys(
            build_order_headers(sources["orders"]),
            warehouse,
            stored_day="purchase_date",
        )
        has_calendar_date = F.isnotnull("stored_day")
        if DIM_DATE in pending:
            has_calendar_date |= will_add_calendar_date(
                warehouse, steps[DIM_DATE], "purchase_date"
            )
        return _with_failure_reason(
            sources, spec, validate_lines(sources, headers, arrivals, has_calendar_date)
        )

    batch = intake.batches[0]
    validated = {
        spec: validate_table(spec).withColumn("extract_date", F.lit(batch.load_date))
        for spec in pending
        if spec in GATED_TABLE_SOURCES
    }
    if validated and (
        failures := sorted(
            compute_gate_results(validated).where("bad_rows > 0").collect()
        )
    ):
        audit.append_entries(
            warehouse, (_build_audit_entry(batch, failure) for failure in failures)
        )
        raise ConstraintViolation(
            "; ".join(f"{row.table_name} has {row.faults}" for row in failures)
        )


def _build_audit_entry(batch: Batch, result: Row) -> AuditEntry:
    """Build a gate result's audit entry. A pass is logged as `PASSED`, since `SUCCESS` would mark the table loaded."""
    if result.bad_rows:
        return AuditEntry(
            batch,
            result.table_name,
            LoadCounts(skipped=result.rows_checked),
            audit.FAILED,
            result.faults,
        )
    return AuditEntry(batch, result.table_name, status=audit.PASSED)
