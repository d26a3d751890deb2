"""Data quality jobs that validate, profile and reconcile sources and loads."""

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.loads import caught_up_warehouse
from starmart.plans import loader
from starmart.plans.warehouse import Warehouse
from starmart.quality import checks, gate, profiles, reconcile, stored
from starmart.sources.extracts import Sources, read_input


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source nulls that would violate the warehouse's NOT NULL constraints."""
    return checks.required_columns(Sources.read(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate natural keys, distinguishing exact duplicates from conflicting records."""
    return checks.unique_keys(Sources.read(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign keys that reference a missing order, customer, product, seller or calendar date."""
    return checks.foreign_keys(Sources.read(spark, data_dir))


def check_column_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that exceed the length or numeric range of their warehouse columns."""
    return checks.column_limits(Sources.read(spark, data_dir))


def check_warehouse_constraints(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all extracts, including returns, and count the stored rows that violate each declared constraint."""
    warehouse = caught_up_warehouse(
        spark, data_dir, warehouse_dir, loader.STAR_STEPS | loader.RETURNS_STEPS
    )
    return stored.count_constraint_violations(warehouse)


def late_arriving_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, products and sellers whose records arrived after orders that reference them."""
    return checks.find_late_arriving_members(Sources.read(spark, data_dir))


def strict_load_gate(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Release extracts with no invalid rows for loading, and return the validation result per table and extract."""
    return gate.release_passing_extracts(
        Warehouse.at(spark, warehouse_dir), Sources.read(spark, data_dir)
    ).drop("faults")


def reconcile_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each extract's item counts and prices by outcome: loaded, rejected, orphaned or fanned out."""
    return reconcile.fact_load(Sources.read(spark, data_dir))


def reconcile_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payment total does not match price plus freight."""
    sources = Sources.read(spark, data_dir)
    return reconcile.order_payments(sources["order_items"], sources["payments"])


def profile_staging_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, blanks and lengths per column and extract."""
    return profiles.profile_columns(Sources.read(spark, data_dir))


def geolocation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zip prefixes whose centroid is skewed by outlier coordinates, with a corrected location."""
    return profiles.find_geolocation_outliers(
        read_input(spark, data_dir, "raw_geolocation")
    )
