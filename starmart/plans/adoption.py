"""Import a star schema from a database, preserving its keys, history and audit log so that loads can resume."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import month_start
from starmart.functions.text import row_hash
from starmart.operators.constraints import conform_to_schema, enforce
from starmart.operators.history import Scd2Spec
from starmart.operators.joins import spread_join
from starmart.operators.ordered import OrderedGroups, preceding_sum
from starmart.plans.members import CUSTOMER_TRACKING, PRODUCT_TRACKING
from starmart.plans.warehouse import Warehouse
from starmart.schemas import (
    AUDIT_LOG,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_ORDERS,
    STAR_SCHEMA,
    TableSpec,
)
from starmart.sources.jdbc import Database
from starmart.sources.scratch import freeing_intermediates, materialize

_TRACKING = {DIM_CUSTOMER: CUSTOMER_TRACKING, DIM_PRODUCT: PRODUCT_TRACKING}


def import_database(warehouse: Warehouse, database: Database) -> None:
    """Run `import_tables` on the database tables with matching names, reading each over parallel connections."""
    import_tables(
        warehouse,
        lambda spec: database.read(warehouse.spark, spec.name, split_by=spec.key),
    )


def import_tables(
    warehouse: Warehouse, read_table: Callable[[TableSpec], DataFrame]
) -> None:
    """Populate a warehouse whose audit log is empty from eight tables with the declared columns.

    The audit log is written last, so an interrupted run is safe to retry. The dimensions don't record which
    batch inserted a row, so rolling back an imported batch removes only its order facts.
    """
    if not warehouse.read(AUDIT_LOG).isEmpty():
        raise ValueError(f"{warehouse.root} is in use already")
    for spec in STAR_SCHEMA:
        with freeing_intermediates():
            df = materialize(conform_to_schema(read_table(spec), spec.fields))
            enforce(df, spec)
            if spec in _TRACKING:
                df = _with_version_numbers(df, spec.key, _TRACKING[spec])
            elif spec is FACT_ORDERS:
                df = _with_fact_dates(df, warehouse.read(DIM_DATE))
            warehouse.replace(spec, df)


def _with_version_numbers(
    versions: DataFrame, key: str, scd2_spec: Scd2Spec
) -> DataFrame:
    """Number each member's versions in key order. Recompute hashes so the next load doesn't see all rows as changed."""
    numbered = OrderedGroups.of(versions, [scd2_spec.member], [key]).scan(
        earlier=preceding_sum(F.lit(1))
    )
    return numbered.rows.withColumns(
        {"version_no": F.col("earlier") + 1, "row_hash": row_hash(scd2_spec.tracked)}
    )


def _with_fact_dates(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Derive the date columns stored with each fact. `estimated_date` can be derived only for delivered orders."""
    for role in ("purchase", "delivered"):
        key = f"order_{role}_date_key"
        facts = spread_join(
            facts,
            dim_date.selectExpr(f"date_key AS {key}", f"full_date AS {role}_date"),
            key,
            "left",
        )
    return facts.withColumns(
        {
            "load_date": F.col("etl_loaded_at").cast("date"),
            "purchase_month": month_start("purchase_date"),
            "estimated_date": F.date_sub("delivered_date", "delivery_days"),
        }
    )
