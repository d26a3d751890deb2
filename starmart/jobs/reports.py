"""Report jobs that read the raw tables directly. Results match the same reports run on a loaded warehouse."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import members
from starmart.plans.sales import read_sales
from starmart.reports import (
    customers,
    estimates,
    logistics,
    operations,
    products,
    revenue,
    standard,
)
from starmart.sources.extracts import Sources, read_input
from starmart.sources.scratch import new_scratch_path
from starmart.sources.table import Table


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, freight, payments and order counts by purchase month."""
    return standard.monthly_revenue(read_sales(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 categories by revenue from delivered orders."""
    return standard.top_categories(read_sales(spark, data_dir))


def state_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivered orders, customers, revenue and satisfaction by customer state."""
    return standard.state_revenue(read_sales(spark, data_dir))


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review scores across early, on-time and late deliveries."""
    return standard.delivery_performance(read_sales(spark, data_dir))


def product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with more than one version."""
    return standard.product_versions(
        members.build_product_history(Sources.read(spark, data_dir))
    )


def recent_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 table loads from the audit history."""
    return standard.recent_loads(read_input(spark, data_dir, "audit_history"))


def unfinished_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incomplete batches from the audit history, with the resume point for each."""
    return operations.unfinished_batches(read_input(spark, data_dir, "audit_history"))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a revenue cube over year, customer state and product category."""
    return revenue.revenue_cube(read_sales(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue with rolling 7-day, year-to-date and prior-year metrics."""
    return revenue.daily_revenue_trend(read_sales(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment amounts by month, payment method and number of instalments."""
    sources = Sources.read(spark, data_dir)
    return revenue.payment_mix(sources["orders"], sources["payments"])


def allocate_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's payment across its products, exact to the cent, to avoid double counting."""
    return revenue.allocate_payments(read_sales(spark, data_dir))


def category_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rates by category and quarter."""
    return revenue.category_return_rates(read_sales(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention by monthly acquisition cohort."""
    return customers.cohort_retention(read_sales(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each buyer."""
    return customers.customer_rfm(read_sales(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products in each category."""
    return products.top_products_per_category(read_sales(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-purchased product pairs with their support and lift."""
    return products.product_pairs(read_sales(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families, the connected components of the co-purchase graph."""
    return products.product_families(read_sales(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each seller's revenue, cancellations, delivery delays, reviews and rank within its state."""
    return logistics.seller_scorecard(
        read_sales(spark, data_dir),
        members.get_known_sellers(Sources.read(spark, data_dir)),
    )


def shipping_distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate freight and delivery delays by seller-to-customer distance."""
    geolocation = read_input(spark, data_dir, "raw_geolocation")
    return logistics.shipping_distance_bands(read_sales(spark, data_dir), geolocation)


def lane_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact delivery delay percentiles for each state-to-state shipping lane."""
    return logistics.lane_lateness(read_sales(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders for each calendar date."""
    return logistics.open_order_backlog(read_input(spark, data_dir, "raw_orders"))


def approx_unique_customers(
    spark: SparkSession, data_dir: str, sketch_dir: str | None = None
) -> DataFrame:
    """Write buyer sketches per month and state, and use them to estimate distinct buyers at four aggregation levels."""
    sketch_table = Table(spark, sketch_dir or new_scratch_path(spark, "sketches"))
    sketch_table.replace(estimates.build_buyer_sketches(read_sales(spark, data_dir)))
    return estimates.estimate_unique_customers(sketch_table.read())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per category."""
    return estimates.estimate_price_quantiles(read_sales(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products and sellers each account for at least 0.2 percent of units sold."""
    return estimates.estimate_best_sellers(
        read_input(spark, data_dir, "raw_order_items")
    )


def sample_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10 percent sample of orders, stratified by month, with all their line items."""
    return estimates.sample_orders(read_sales(spark, data_dir))
