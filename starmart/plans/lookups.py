"""Surrogate key lookups against the stored dimensions. Unmatched rows get a null key."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.history import (
    filter_effective_versions,
    collect_timeline,
    valid_on,
)
from starmart.operators.joins import spread_join
from starmart.operators.key_filter import might_match
from starmart.plans.warehouse import Warehouse
from starmart.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PAYMENT_TYPE,
    DIM_PRODUCT,
    DIM_SELLER,
    OPEN_END_DATE,
)
from starmart.session import run_concurrently

_SCD2_DIMENSIONS = {"customer": DIM_CUSTOMER, "product": DIM_PRODUCT}
_DIMENSIONS = {**_SCD2_DIMENSIONS, "seller": DIM_SELLER}


def with_date_keys(
    df: DataFrame, warehouse: Warehouse, **date_col_by_key: str
) -> DataFrame:
    """Add date dimension keys for the given date columns, e.g. ``cancel_date_key="cancel_date"``."""
    calendar = warehouse.read_stored(DIM_DATE)
    for key_col, date_col in date_col_by_key.items():
        df = spread_join(
            df,
            calendar.selectExpr(f"full_date AS {date_col}", f"date_key AS {key_col}"),
            date_col,
            "left",
        )
    return df


def with_order_date_keys(headers: DataFrame, warehouse: Warehouse) -> DataFrame:
    roles = {
        "order_purchase_date_key": "purchase_date",
        "order_delivered_date_key": "delivered_date",
    }
    return with_date_keys(headers, warehouse, **roles)


def with_payment_type_key(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    return spread_join(df, warehouse.read(DIM_PAYMENT_TYPE), "payment_type", "left")


def with_member_key(
    df: DataFrame, warehouse: Warehouse, member: str, as_of: date = OPEN_END_DATE
) -> DataFrame:
    """Add the surrogate key of a customer, product or seller as of a date. Defaults to the current key."""
    keys = (
        _read_keys_with_validity(warehouse, member)
        .where(valid_on(F.lit(as_of)))
        .selectExpr(f"{member}_id", f"{member}_key")
    )
    return spread_join(df, keys, f"{member}_id", "left")


def with_customer_key(
    headers: DataFrame, warehouse: Warehouse, as_of: date = OPEN_END_DATE
) -> DataFrame:
    """Like `with_member_key`, for order headers. A nightly batch references few customers; the rest aren't shuffled."""
    versions = warehouse.read_versions(DIM_CUSTOMER, headers).where(
        valid_on(F.lit(as_of))
    )
    return spread_join(
        headers, versions.select("customer_id", "customer_key"), "customer_id", "left"
    )


def nullify_resolved_id(df: DataFrame, member: str, has_key: Column) -> DataFrame:
    """Null out a member's id where its much smaller key can be shuffled instead. `with_member_ids` restores it."""
    return df.withColumn(
        f"{member}_id", F.when(~has_key.eqNullSafe(True), F.col(f"{member}_id"))
    )


def with_member_ids(
    df: DataFrame, warehouse: Warehouse, members: Sequence[str]
) -> DataFrame:
    """Restore natural ids from the surrogate keys of stored order lines, pruning unreferenced members before the join.

    Most rejected lines were rejected for a missing key, so null keys are distributed by order id to avoid skew.
    """
    row_count = df.count()
    filters = (
        partial(might_match, df, [f"{member}_key"], row_count) for member in members
    )
    for member, is_referenced in zip(
        members, run_concurrently(warehouse.spark, filters)
    ):
        key_col, id_col = f"{member}_key", f"{member}_id"
        ids = (
            warehouse.table(_DIMENSIONS[member])
            .read()
            .where(is_referenced)
            .selectExpr(key_col, f"{id_col} AS _id")
        )
        restored_id = (
            F.coalesce("_id", id_col) if id_col in df.columns else F.col("_id")
        )
        df = (
            spread_join(df, ids, key_col, "left", spread_nulls_by="order_id")
            .withColumn(id_col, restored_id)
            .drop("_id")
        )
    return df


def build_key_timelines(
    warehouse: Warehouse, member: str, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per member with its surrogate key timeline for the date range and its `arrived` date."""
    keys = filter_effective_versions(_read_keys_with_validity(warehouse, member))
    return (
        keys.where(
            f"expiry_date >= DATE '{start_date}' AND effective_date <= DATE '{end_date}'"
        )
        .groupBy(f"{member}_id")
        .agg(
            F.min("effective_date").alias("arrived"),
            collect_timeline("effective_date", f"{member}_key").alias(f"{member}_keys"),
        )
    )


def _read_keys_with_validity(warehouse: Warehouse, member: str) -> DataFrame:
    """Read a dimension with effective and expiry dates. A seller has a single row, valid from its load date."""
    if member in _SCD2_DIMENSIONS:
        return warehouse.read_stored(_SCD2_DIMENSIONS[member])
    return warehouse.read_stored(DIM_SELLER).selectExpr(
        "*",
        f"coalesce(load_date, DATE '{date.min}') AS effective_date",
        f"DATE '{OPEN_END_DATE}' AS expiry_date",
    )
