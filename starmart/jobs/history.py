"""Jobs that analyze the SCD Type 2 history of the customer and product dimensions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.batch import assign_daily_batches
from starmart.jobs.loads import caught_up_warehouse
from starmart.plans import members
from starmart.plans.sales import (
    incremental_sales_from_sources,
    sales_from_sources,
    sales_from_warehouse,
)
from starmart.reports import history, standard
from starmart.sources.extracts import Sources, read_input
from starmart.sources.scratch import materialize


def customers_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2018, 5, 15)
) -> DataFrame:
    """Return a snapshot of the customer dimension as of `day`."""
    return history.customers_as_of(
        members.build_customer_history(Sources.read(spark, data_dir)), day
    )


def classify_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the change the latest extract would make to each customer, without applying it."""
    customers_df = read_input(spark, data_dir, "raw_customers")
    is_latest = (
        F.col("extract_date") == customers_df.agg(F.max("extract_date")).collect()[0][0]
    )
    existing_df = members.build_customer_history(
        Sources.of(spark, {"customers": customers_df.where(~is_latest)})
    )
    incoming_df = assign_daily_batches(customers_df.where(is_latest)).withColumnRenamed(
        "customer_zip_code_prefix", "customer_zip_code"
    )
    return history.classify_changes(existing_df, incoming_df, members.CUSTOMER_TRACKING)


def customer_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer moves between states, per load."""
    versions_df = members.build_customer_history(Sources.read(spark, data_dir))
    changed_df = versions_df.where("version_no > 1 OR NOT is_current")
    return history.customer_moves(
        materialize(
            changed_df.select(
                "customer_id", "version_no", "customer_state", "effective_date"
            )
        )
    )


def discarded_product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product changes that are missing from the history because the row hash does not detect them."""
    sources = Sources.read(spark, data_dir)
    products_df = members.prepare_products(
        assign_daily_batches(sources["products"]), sources["categories"]
    )
    return history.discarded_product_changes(products_df)


def facts_at_purchase_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact to the customer and product versions in effect on its purchase date."""
    sources = Sources.read(spark, data_dir)
    return history.facts_at_purchase_version(
        sales_from_sources(sources),
        members.build_customer_history(sources),
        members.build_product_history(sources),
    )


def category_revenue_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category revenue as loaded, restated to current categories, and filtered to current versions."""
    sources = Sources.read(spark, data_dir)
    facts = incremental_sales_from_sources(
        sources, "product_id", "order_status", "price"
    )
    return history.category_revenue_by_version(
        facts, members.build_product_history(sources)
    )


def state_revenue_of_unmoved_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report state revenue from an incrementally loaded warehouse, excluding facts linked to expired addresses."""
    warehouse = caught_up_warehouse(spark, data_dir, warehouse_dir)
    return standard.state_revenue(sales_from_warehouse(warehouse, current_only=True))
