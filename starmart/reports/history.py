"""Point-in-time and change reports on the SCD2 customer and product dimensions."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numbers import sum_or_zero
from starmart.functions.orders import is_delivered
from starmart.functions.text import row_hash
from starmart.operators.history import (
    Scd2Spec,
    compare_with_current,
    filter_effective_versions,
    is_new_version,
    valid_on,
)
from starmart.operators.joins import spread_join
from starmart.operators.ordered import previous_non_null
from starmart.plans.members import PRODUCT_TRACKING
from starmart.plans.sales import PRODUCT_ATTRIBUTES, Sales, with_version_as_of


def customers_as_of(customers: DataFrame, as_of_date: date) -> DataFrame:
    """Return each customer's version in effect on `as_of_date`, with the number of later versions."""
    columns = (
        "version_no",
        "customer_city",
        "customer_state",
        "customer_zip_code",
        "effective_date",
        "expiry_date",
    )
    # Version numbers are consecutive and the current version is the last, so two rows per customer are enough.
    versions = customers.where(valid_on(F.lit(as_of_date)) | F.col("is_current"))
    last_version = F.max("version_no").over(Window.partitionBy("customer_id"))
    with_counts = versions.withColumn(
        "later_versions", (last_version - F.col("version_no")).cast("bigint")
    )
    return with_counts.where(valid_on(F.lit(as_of_date))).select(
        "customer_id", *columns, "later_versions"
    )


def classify_changes(
    dimension: DataFrame, incoming: DataFrame, spec: Scd2Spec
) -> DataFrame:
    """Classify how merging a batch would affect each business key: new, absent, unchanged, reverted or changed."""
    key_col = spec.member
    incoming_hashes = (
        incoming.where(f"{key_col} IS NOT NULL")
        .withColumn("row_hash", row_hash(spec.tracked))
        .groupBy(key_col)
        .agg(
            F.max_by("row_hash", "position").alias("new_hash"),
            F.expr("min(row_hash) = max(row_hash) AS all_alike"),
            F.count("*").alias("incoming_rows"),
        )
    )
    current_hashes = dimension.where("is_current").selectExpr(
        key_col, "row_hash AS old_hash"
    )
    change_type = (
        F.when(F.isnull("old_hash"), "new")
        .when(F.isnull("new_hash"), "absent")
        .when(F.expr("old_hash != new_hash"), "changed")
        .when(F.col("all_alike"), "unchanged")
        .otherwise("reverted")
    )
    joined = current_hashes.join(incoming_hashes, key_col, "full").fillna(
        {"incoming_rows": 0}
    )
    return joined.select(
        key_col, change_type.alias("change"), "old_hash", "new_hash", "incoming_rows"
    )


def customer_moves(customers: DataFrame) -> DataFrame:
    """Count customer moves between states per load date. `returns` counts moves back to a customer's earlier state."""
    versions = customers.where("customer_state IS NOT NULL")
    destinations = versions.selectExpr(
        "customer_id",
        "version_no",
        "effective_date AS move_date",
        "customer_state AS to_state",
    )
    origins = versions.selectExpr(
        "customer_id", "version_no + 1 AS version_no", "customer_state AS from_state"
    )
    first_versions = destinations.groupBy("customer_id", "to_state").agg(
        F.min("version_no").alias("first_stay")
    )
    moves = destinations.join(origins, ["customer_id", "version_no"]).where(
        "from_state != to_state"
    )
    return (
        spread_join(moves, first_versions, ["customer_id", "to_state"])
        .groupBy("move_date", "from_state", "to_state")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("customer_id").alias("customers"),
            F.expr("count_if(first_stay < version_no) AS returns"),
        )
    )


def discarded_product_changes(incoming: DataFrame) -> DataFrame:
    """For each row skipped by the SCD2 merge, list the attributes that differ from the then-current version."""
    values = F.expr(
        f"array({', '.join(f'string({name})' for name in PRODUCT_ATTRIBUTES)})"
    )
    compared = compare_with_current(
        incoming.withColumn("incoming_values", values), PRODUCT_TRACKING
    ).scan(
        stored_values=previous_non_null(
            F.when(is_new_version(), F.col("incoming_values"))
        )
    )
    zipped_attributes = F.arrays_zip(
        F.lit(list(PRODUCT_ATTRIBUTES)), "stored_values", "incoming_values"
    )
    return (
        compared.rows.where(~is_new_version())
        .select(
            "*",
            F.inline(zipped_attributes).alias(
                "attribute", "stored_value", "incoming_value"
            ),
        )
        .where("NOT stored_value <=> incoming_value")
        .select(
            "row_id",
            "attribute",
            "product_id",
            "extract_date",
            "stored_value",
            "incoming_value",
        )
    )


def facts_at_purchase_version(
    sales: Sales, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Join each fact to the customer and product versions in effect on its purchase date.

    History starts when a dimension member is first loaded. Earlier purchases use the version in effect on that
    first load date and are flagged as `backdated`.
    """
    facts = sales(
        "order_id",
        "order_item_id",
        "purchase_date",
        "price",
        "customer_id",
        "product_id",
    )
    dimensions = (
        ("customer", customers, "customer_state"),
        ("product", products, "product_category"),
    )
    for entity, versions, attribute in dimensions:
        since_col = f"{entity}_since"
        backdated_versions = (
            filter_effective_versions(versions)
            .withColumn(
                since_col,
                F.min("effective_date").over(Window.partitionBy(f"{entity}_id")),
            )
            .withColumn(
                "effective_date",
                F.expr(
                    f"IF(effective_date = {since_col}, DATE '{date.min}', effective_date)"
                ),
            )
        )
        facts = with_version_as_of(
            facts,
            backdated_versions,
            entity,
            F.col("purchase_date"),
            attribute,
            since_col,
        )
    return facts.selectExpr(
        "order_id",
        "order_item_id",
        "purchase_date",
        "price",
        "customer_id",
        "customer_version",
        "customer_state",
        "product_id",
        "product_version",
        "product_category",
        "purchase_date < greatest(customer_since, product_since) AS backdated",
    )


def category_revenue_by_version(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return delivered revenue per category, both as loaded and restated to each product's latest category.

    As-loaded revenue is also split between current and expired product versions.
    `facts` must contain `product_id`, `load_date`, `order_status` and `price`.
    """
    revenue = (
        facts.where(is_delivered())
        .groupBy("product_id", "load_date")
        .agg(F.sum("price").alias("price"))
    )
    latest_category = F.max_by("product_category", "version_no").over(
        Window.partitionBy("product_id")
    )
    versions = filter_effective_versions(products).withColumn(
        "latest_category", latest_category
    )
    joined = with_version_as_of(
        revenue,
        versions,
        "product",
        F.col("load_date"),
        "product_category",
        "latest_category",
        "is_current",
    )
    unpivoted = joined.selectExpr(
        "price",
        "is_current",
        "stack(2, false, product_category, true, latest_category) AS (restated, product_category)",
    )
    conditions = {
        "revenue_as_loaded": "NOT restated",
        "revenue_current_only": "NOT restated AND is_current",
        "revenue_expired": "NOT restated AND NOT is_current",
        "revenue_restated": "restated",
    }
    totals = (
        sum_or_zero("price", F.expr(condition)).alias(name)
        for name, condition in conditions.items()
    )
    return unpivoted.groupBy("product_category").agg(*totals)
