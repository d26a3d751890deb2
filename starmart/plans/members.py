"""Dimension members derived from the sources. Nothing here reads or writes the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.batch import assign_daily_batches
from starmart.functions.geo import on_globe
from starmart.functions.numbers import finite_or_null
from starmart.operators.history import Scd2Spec, build_new_versions
from starmart.operators.joins import spread_join
from starmart.operators.key_filter import might_be_duplicate
from starmart.schemas import DIM_CUSTOMER, DIM_PRODUCT
from starmart.sources.extracts import Sources

# SCD2 tracked attributes, in hash order. A change to any of them creates a new version.
CUSTOMER_TRACKING = Scd2Spec(
    "customer_id", ("customer_city", "customer_state", "customer_zip_code")
)
PRODUCT_TRACKING = Scd2Spec(
    "product_id", ("product_category", "product_weight_g", "product_length_cm")
)

COORDINATES = ("latitude", "longitude")
PRODUCT_MEASURES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


def compute_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Compute the mean coordinates per zip prefix, including duplicate points and ignoring non-finite values."""
    return (
        geolocation.where("geolocation_zip_code_prefix IS NOT NULL")
        .groupBy("geolocation_zip_code_prefix")
        .agg(
            F.avg(finite_or_null("geolocation_lat")).alias("latitude"),
            F.avg(finite_or_null("geolocation_lng")).alias("longitude"),
            F.count("*").alias("points"),
        )
        .selectExpr(
            "CAST(geolocation_zip_code_prefix AS string) AS zip_code",
            "latitude",
            "longitude",
            "points",
        )
    )


def get_valid_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Return `zip_code`, `latitude` and `longitude` for the centroids with valid coordinates."""
    return (
        compute_zip_centroids(geolocation)
        .where(on_globe("latitude", "longitude"))
        .drop("points")
    )


def distinct_addresses(customers: DataFrame) -> DataFrame:
    """Map customer rows to the dimension's columns and deduplicate within each batch, keeping the last position."""
    columns = [
        "customer_id",
        "customer_city",
        "customer_state",
        "load_date",
        "etl_batch_id",
    ]
    zip_code = F.expr("CAST(customer_zip_code_prefix AS string) AS customer_zip_code")
    addresses = customers.select(*columns, zip_code, "position")
    dedup_cols = addresses.columns[:-1]
    maybe_duplicate = might_be_duplicate(addresses, dedup_cols)
    deduplicated = (
        addresses.where(maybe_duplicate)
        .groupBy(*dedup_cols)
        .agg(F.max("position").alias("position"))
    )
    return addresses.where(~maybe_duplicate).union(deduplicated)


def geocode(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Add the centroid of each customer's zip code. A coordinate is null if it is unknown or overflows its type."""
    centroids = compute_zip_centroids(geolocation).selectExpr(
        "zip_code AS customer_zip_code",
        *(
            f"try_cast({name} AS {DIM_CUSTOMER.field(name).stored_type}) AS {name}"
            for name in COORDINATES
        ),
    )
    return spread_join(customers, centroids, "customer_zip_code", "left")


def translate_categories(
    products: DataFrame,
    categories: DataFrame,
    original_col: str = "string_field_0",
    english_col: str = "string_field_1",
) -> DataFrame:
    """Add `product_category`: the category's first English name in sort order, falling back to its original name."""
    translations = categories.groupBy(
        F.col(original_col).alias("product_category_name")
    ).agg(F.min(english_col).alias("translation"))
    translated = spread_join(products, translations, "product_category_name", "left")
    return translated.withColumn(
        "product_category", F.coalesce("translation", "product_category_name")
    ).drop("translation")


def prepare_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Translate categories and round measures to the dimension's types. A measure that overflows becomes null."""
    measures = {
        name: F.expr(f"try_cast({name} AS {DIM_PRODUCT.field(name).stored_type})")
        for name in PRODUCT_MEASURES
    }
    return (
        translate_categories(products, categories)
        .withColumns(measures)
        .drop("product_category_name")
    )


def build_customer_history(sources: Sources) -> DataFrame:
    """Build the customer SCD2 versions that daily loads would produce, without surrogate keys or coordinates."""
    addresses = distinct_addresses(assign_daily_batches(sources["customers"]))
    return build_new_versions(
        addresses, CUSTOMER_TRACKING, sized_by=sources["customers"]
    )


def build_product_history(sources: Sources) -> DataFrame:
    """Build the product SCD2 versions that daily loads would produce, without surrogate keys."""
    products = prepare_products(
        assign_daily_batches(sources["products"]), sources["categories"]
    )
    return build_new_versions(products, PRODUCT_TRACKING, sized_by=sources["products"])


def seller_address() -> Column:
    """Return a seller's address as a struct, for null-safe comparison."""
    return F.expr(
        "struct(seller_city, seller_state, CAST(seller_zip_code_prefix AS string) AS seller_zip_code)"
    )


def deduplicate_sellers(sellers: DataFrame) -> DataFrame:
    """Return the earliest record for each seller, with its `load_date` and `etl_batch_id`."""
    details = F.struct(seller_address().alias("address"), "load_date", "etl_batch_id")
    return (
        sellers.where("seller_id IS NOT NULL")
        .groupBy("seller_id")
        .agg(F.min_by(details, F.struct("load_date", "position")).alias("first"))
        .selectExpr(
            "seller_id", "first.address.*", "first.load_date", "first.etl_batch_id"
        )
    )


def get_known_sellers(sources: Sources) -> DataFrame:
    """Return the sellers that loading every extract would produce, without surrogate keys."""
    return deduplicate_sellers(assign_daily_batches(sources["sellers"]))


def flag_seller_conflicts(sellers: DataFrame, known_sellers: DataFrame) -> DataFrame:
    """Add `conflicts`: whether the row's address differs from that seller's address in `known_sellers`."""
    addresses = known_sellers.selectExpr(
        "seller_id",
        "struct(seller_city, seller_state, seller_zip_code) AS known_address",
    )
    joined = spread_join(sellers, addresses, "seller_id", "left")
    has_conflict = F.coalesce(seller_address() != F.col("known_address"), F.lit(False))
    return joined.withColumn("conflicts", has_conflict).drop("known_address")


def get_first_arrival_dates(members: DataFrame, id_col: str) -> DataFrame:
    """Return the earliest extract date of each member id as `arrived`."""
    return (
        members.where(f"{id_col} IS NOT NULL")
        .groupBy(id_col)
        .agg(F.min("extract_date").alias("arrived"))
    )


def build_geography(sources: Sources) -> DataFrame:
    """Return one row per zip prefix, with its centroid and the most frequent city and state among its addresses."""
    customers, sellers = (
        sources[f"{party}s"].selectExpr(
            f"CAST({party}_zip_code_prefix AS string) AS zip_code",
            f"{party}_city AS city",
            f"{party}_state AS state",
        )
        for party in ("customer", "seller")
    )
    address_counts = (
        customers.union(sellers)
        .where("zip_code IS NOT NULL")
        .groupBy("zip_code", "city", "state")
        .count()
    )
    sort_key = F.expr(
        "CASE WHEN city IS NOT NULL AND state IS NOT NULL THEN struct(-count AS rank, state, city) END"
    )
    locations = (
        address_counts.groupBy("zip_code")
        .agg(F.min(sort_key).alias("winner"), F.count(sort_key).alias("spellings"))
        .selectExpr("zip_code", "winner.city", "winner.state", "spellings")
    )
    centroids = compute_zip_centroids(sources["geolocation"]).drop("points")
    return locations.join(centroids, "zip_code", "full").fillna({"spellings": 0})
