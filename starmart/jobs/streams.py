"""Structured Streaming jobs that read tables as file sources.

Each job processes the available files and then stops. When rerun with the same output directory, it resumes from
its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.dimensions import VALIDITY
from starmart.plans import loader
from starmart.plans.intake import Intake
from starmart.plans.members import CUSTOMER_TRACKING
from starmart.plans.sales import sales_from_warehouse
from starmart.plans.staging import Staging
from starmart.plans.warehouse import Warehouse
from starmart.schemas import DIM_CUSTOMER, SOURCE_COLUMNS
from starmart.sources.drop import unpack
from starmart.sources.extracts import Sources, input_path, read_input
from starmart.sources.scratch import new_scratch_path
from starmart.streaming import live_tables, loads
from starmart.streaming.runner import read_feed


def _feed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_feed(spark, input_path(data_dir, table), table)


def stream_stage_files(
    spark: SparkSession, data_dir: str, staging_dir: str | None = None
) -> DataFrame:
    """Stage each incoming order item file once, and return the staging table."""
    staging = Staging.at(spark, staging_dir)
    source = "order_items"
    drop = unpack(
        read_input(spark, data_dir, "landing_files"),
        f"{staging.root}/landing",
        [source],
    )
    loads.stage_files(drop, source, staging).awaitTermination()
    return (
        loads.get_stream_staging_table(staging, source)
        .read()
        .select("file_id", *SOURCE_COLUMNS[source])
    )


def stream_customer_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge incoming address extracts into the SCD Type 2 customer dimension, and return all versions."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    geolocation = Sources.read(spark, data_dir)["geolocation"]
    loads.merge_customer_stream(
        _feed(spark, data_dir, "raw_customers"), warehouse, geolocation
    ).awaitTermination()
    versions_df = warehouse.read_stored(DIM_CUSTOMER)
    return versions_df.select(
        "customer_id", "version_no", *CUSTOMER_TRACKING.tracked, *VALIDITY
    )


def stream_fact_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the dimensions, stream order items into the fact table, and return the facts."""
    sources = Sources.read(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    loader.run_steps(
        warehouse,
        Intake.extracts(sources.without("order_items")),
        loader.DIMENSION_STEPS,
    )
    loads.load_items(
        _feed(spark, data_dir, "raw_order_items"), sources, warehouse
    ).awaitTermination()
    return sales_from_warehouse(warehouse)(
        *(
            "order_id",
            "order_item_id",
            "customer_id",
            "customer_state",
            "product_id",
            "product_category",
            "seller_id",
        ),
        *("order_purchase_date_key", "price", "order_status"),
    )


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily order and revenue totals from the order stream, and return them."""
    revenue_table = live_tables.DailyRevenue(
        spark, table_dir or new_scratch_path(spark, "daily-revenue")
    )
    items_df = read_input(spark, data_dir, "raw_order_items")
    revenue_table.follow(
        _feed(spark, data_dir, "raw_orders"), items_df
    ).awaitTermination()
    return revenue_table.read()


def stream_order_status(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Apply the order status change feed, and return the latest status of each order."""
    status_table = live_tables.OrderStatus(
        spark, table_dir or new_scratch_path(spark, "order-status")
    )
    status_table.follow(_feed(spark, data_dir, "raw_order_updates")).awaitTermination()
    return status_table.read()


def stream_order_payments(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Join the order and payment streams regardless of arrival order, and return matches and unpaid orders."""
    matches_table = live_tables.PaymentMatches(
        spark, table_dir or new_scratch_path(spark, "order-payments")
    )
    matches_table.follow(
        _feed(spark, data_dir, "raw_orders"), _feed(spark, data_dir, "raw_payments")
    ).awaitTermination()
    return matches_table.read()


def stream_distinct_lines(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Deduplicate the order item stream, storing the first occurrence of each item, and return the stored rows."""
    items_table = live_tables.DistinctItems(
        spark, table_dir or new_scratch_path(spark, "distinct-items")
    )
    items_table.follow(_feed(spark, data_dir, "raw_order_items")).awaitTermination()
    return items_table.read()
