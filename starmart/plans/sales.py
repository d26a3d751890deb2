"""Sales: denormalized order facts for reports, with natural ids, dates and attributes in place of surrogate keys.

A report requests the columns it needs, e.g. ``sales("price", "customer_state")``, and only the tables providing
them are joined. The same report runs against a stored star schema (`sales_from_warehouse`) or against the rows
that loading the sources would produce (`sales_from_sources`).
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import in_calendar
from starmart.functions.geo import great_circle_km
from starmart.operators.history import filter_effective_versions, valid_on
from starmart.operators.joins import locality_preserving_join, keep_known, spread_join
from starmart.plans import lines, members, schedule
from starmart.plans.warehouse import Warehouse
from starmart.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PAYMENT_TYPE,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_ORDERS,
    TableSpec,
)
from starmart.sources.extracts import Sources

CUSTOMER_ATTRIBUTES = ("customer_city", "customer_state", "customer_zip_code")
PRODUCT_ATTRIBUTES = ("product_category", *members.PRODUCT_MEASURES)
SELLER_ATTRIBUTES = ("seller_city", "seller_state", "seller_zip_code")
PAYMENT_METRIC_COLUMNS = ("payment_value", "payment_installments", "payment_type")


class Sales(ABC):
    @abstractmethod
    def __call__(self, *columns: str) -> DataFrame:
        """Return one row per fact with the requested columns."""

    def totals(self, *columns: str) -> DataFrame:
        """Return sales for reports whose only item-level columns are `price`, `freight_value` and `product_category`.

        A row may aggregate several facts of one order: `lines` is their count, and `price` and `freight_value` are
        their sums. Every other column, including `payment_value`, holds the value that those facts share.
        """
        return self(*columns).withColumn("lines", F.lit(1))


def sales_from_sources(sources: Sources) -> Sales:
    """Return the lines that the fact table would accept, with member attributes as of the latest extract."""
    return _SourceSales(sources)


def read_sales(spark: SparkSession, data_dir: str) -> Sales:
    """Return `sales_from_sources` for the raw tables in `data_dir`."""
    return sales_from_sources(Sources.read(spark, data_dir))


def sales_from_warehouse(warehouse: Warehouse, current_only: bool = False) -> Sales:
    """Return the stored facts with attributes from the dimension versions they referenced at load time.

    With `current_only`, a fact is excluded if any requested column comes from an expired version. Revenue reported
    this way decreases as customers move and products change.
    """
    return _WarehouseSales(warehouse, current_only)


def read_denormalized_facts(warehouse: Warehouse) -> DataFrame:
    """Read every stored fact with its key, its measures and the dimension members that its foreign keys reference."""
    return sales_from_warehouse(warehouse)(
        *(
            "order_key",
            "order_id",
            "order_item_id",
            "customer_id",
            "customer_state",
            "product_id",
            "product_category",
        ),
        *(
            "seller_id",
            "payment_type",
            "order_purchase_date_key",
            "order_delivered_date_key",
            "price",
            "freight_value",
        ),
        *(
            "payment_value",
            "payment_installments",
            "review_score",
            "delivery_days",
            "order_status",
            "etl_batch_id",
        ),
    )


def read_facts_as_loaded(warehouse: Warehouse) -> DataFrame:
    """Read every stored fact with its load date, referenced dimension versions and order-level metrics."""
    return sales_from_warehouse(warehouse)(
        *(
            "order_id",
            "order_item_id",
            "load_date",
            "customer_id",
            "customer_version",
            "product_id",
            "product_version",
        ),
        *("price", "payment_value", "review_score", "order_status"),
    )


@dataclass(frozen=True)
class _SourceSales(Sales):
    sources: Sources

    def __call__(self, *columns: str) -> DataFrame:
        headers = self._headers(columns)
        metrics = self._order_figures(columns)
        if metrics is not None:
            headers = spread_join(headers, metrics, "order_id", "left")
        items = self._items(columns, in_place=True)
        return lines.join_lines(items, headers, self.sources["orders"]).selectExpr(
            *columns
        )

    def totals(self, *columns: str) -> DataFrame:
        """Pre-aggregate items before the shuffle by order, so no order id is a hot key on both sides of the join."""
        sums = (F.sum(name).alias(name) for name in ("price", "freight_value"))
        grain = ["order_id", *_filter_requested_columns(["product_category"], columns)]
        item_totals = (
            self._items(columns).groupBy(*grain).agg(F.count("*").alias("lines"), *sums)
        )
        metrics = self._order_figures(columns)
        if metrics is not None:
            item_totals = item_totals.join(metrics, "order_id", "left")
        return spread_join(item_totals, self._headers(columns), "order_id").selectExpr(
            *columns, "lines"
        )

    def _headers(self, columns: Collection[str]) -> DataFrame:
        headers = lines.build_order_headers(self.sources["orders"]).where(
            in_calendar("purchase_date")
        )
        headers = headers.withColumn(
            "delivered_date",
            F.when(in_calendar("delivered_date"), F.col("delivered_date")),
        )
        return spread_join(headers, self._members("customer", columns), "customer_id")

    def _items(self, columns: Collection[str], in_place: bool = False) -> DataFrame:
        """Join valid items to sellers and products. `in_place` avoids shuffling items for existence-only checks."""
        items = self.sources["order_items"].where(
            "order_item_id IS NOT NULL AND price IS NOT NULL"
        )
        for member in ("seller", "product"):
            dimension = self._members(member, columns)
            join_key = f"{member}_id"
            join_fn = (
                keep_known
                if in_place and dimension.columns == [join_key]
                else spread_join
            )
            items = join_fn(items, dimension, join_key)
        return items

    def _order_figures(self, columns: Collection[str]) -> DataFrame | None:
        needs_payments = bool(
            _filter_requested_columns(PAYMENT_METRIC_COLUMNS, columns)
        )
        needs_reviews = "review_score" in columns
        if needs_payments and needs_reviews:
            return lines.aggregate_order_metrics(
                self.sources["payments"], self.sources["reviews"]
            )
        if needs_payments:
            return lines.aggregate_order_payments(self.sources["payments"])
        return (
            lines.aggregate_order_reviews(self.sources["reviews"])
            if needs_reviews
            else None
        )

    def _members(self, member: str, columns: Collection[str]) -> DataFrame:
        """Return one row per known member. History is computed only if one of its attributes is requested."""
        attributes, get_current = {
            "customer": (
                CUSTOMER_ATTRIBUTES,
                lambda: members.build_customer_history(self.sources).where(
                    "is_current"
                ),
            ),
            "product": (
                PRODUCT_ATTRIBUTES,
                lambda: members.build_product_history(self.sources).where("is_current"),
            ),
            "seller": (
                SELLER_ATTRIBUTES,
                lambda: members.get_known_sellers(self.sources),
            ),
        }[member]
        requested = _filter_requested_columns(attributes, columns)
        if requested:
            return get_current().selectExpr(f"{member}_id", *requested)
        return self.sources[f"{member}s"].selectExpr(f"{member}_id").distinct()


def _filter_requested_columns(
    available: Iterable[str], columns: Collection[str]
) -> list[str]:
    return [name for name in available if name in columns]


class _DimensionRole(NamedTuple):
    """A dimension referenced by one fact table foreign key. `columns` maps sales columns to dimension columns."""

    foreign_key: str
    dimension: TableSpec
    columns: dict[str, str]


def _identity_mapping(*names: str) -> dict[str, str]:
    return {name: name for name in names}


def _versioned_column_mapping(member: str, attributes: Iterable[str]) -> dict[str, str]:
    return {
        **_identity_mapping(f"{member}_id", *attributes),
        f"{member}_version": "version_no",
    }


_SMALL_ROLES = (
    _DimensionRole("order_purchase_date_key", DIM_DATE, {"purchase_date": "full_date"}),
    _DimensionRole(
        "order_delivered_date_key", DIM_DATE, {"delivered_date": "full_date"}
    ),
    _DimensionRole(
        "payment_type_key", DIM_PAYMENT_TYPE, _identity_mapping("payment_type")
    ),
)
_MEMBER_ROLES = (
    _DimensionRole(
        "customer_key",
        DIM_CUSTOMER,
        _versioned_column_mapping("customer", CUSTOMER_ATTRIBUTES),
    ),
    _DimensionRole(
        "seller_key", DIM_SELLER, _identity_mapping("seller_id", *SELLER_ATTRIBUTES)
    ),
    _DimensionRole(
        "product_key",
        DIM_PRODUCT,
        _versioned_column_mapping("product", PRODUCT_ATTRIBUTES),
    ),
)


@dataclass(frozen=True)
class _WarehouseSales(Sales):
    warehouse: Warehouse
    current_only: bool

    def __call__(self, *columns: str) -> DataFrame:
        """Join the facts to the dimensions that provide the requested columns.

        With several member dimensions, only keys are shuffled for each lookup, and full fact rows are shuffled once.
        """
        facts = self.warehouse.read_stored(FACT_ORDERS)
        sales = self._joined(_SMALL_ROLES, columns, facts)
        roles = [
            role
            for role in _MEMBER_ROLES
            if _filter_requested_columns(role.columns, columns)
        ]
        if len(roles) < 2:
            return self._joined(roles, columns, sales).selectExpr(*columns)
        for role in roles:
            attributes = self._joined(
                [role], columns, facts.select(FACT_ORDERS.key, role.foreign_key)
            )
            sales = locality_preserving_join(
                sales, attributes.drop(role.foreign_key), FACT_ORDERS.key
            )
        return sales.selectExpr(*columns)

    def _joined(
        self,
        roles: Iterable[_DimensionRole],
        columns: Collection[str],
        sales: DataFrame,
    ) -> DataFrame:
        for role in roles:
            select_exprs = [
                f"{role.columns[name]} AS {name}"
                for name in _filter_requested_columns(role.columns, columns)
            ]
            if not select_exprs:
                continue
            dimension = self.warehouse.read_stored(role.dimension)
            how = "left"
            if self.current_only and "is_current" in dimension.columns:
                dimension = dimension.where("is_current")
                how = "inner"
            dimension = dimension.selectExpr(
                f"{role.dimension.key} AS {role.foreign_key}", *select_exprs
            )
            sales = spread_join(sales, dimension, role.foreign_key, how)
        return sales


def incremental_sales_from_sources(sources: Sources, *columns: str) -> DataFrame:
    """Return the lines that incremental loads would store, with their `load_date` and the requested line columns."""
    headers = lines.build_order_headers(sources["orders"])
    arrivals = lines.get_member_arrival_dates(sources)
    join_inputs = schedule.with_ready_dates(
        sources["order_items"], headers, arrivals, in_calendar("purchase_date")
    )
    loaded = schedule.with_load_schedule(
        lines.join_lines(*join_inputs, sources["orders"])
    ).where(schedule.is_loaded())
    return loaded.selectExpr(*columns, "key_loaded_on AS load_date")


def with_version_as_of(
    sales: DataFrame, versions: DataFrame, member: str, as_of: Column, *attributes: str
) -> DataFrame:
    """Add the SCD2 version number and the given attributes of a customer or product as of a date."""
    effective_versions = filter_effective_versions(versions).selectExpr(
        f"{member}_id",
        f"version_no AS {member}_version",
        "effective_date",
        "expiry_date",
        *attributes,
    )
    return spread_join(
        sales, effective_versions, f"{member}_id", "left", where=valid_on(as_of)
    ).drop("effective_date", "expiry_date")


def with_distance(sales: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Add `distance_km` from `seller_zip_code` to `customer_zip_code`; null if either has no valid centroid."""
    centroids = members.get_valid_zip_centroids(geolocation)
    for party in ("seller", "customer"):
        party_centroids = centroids.toDF(
            f"{party}_zip_code", f"{party}_lat", f"{party}_lng"
        )
        sales = spread_join(sales, party_centroids, f"{party}_zip_code", "left")
    coordinates = ("seller_lat", "seller_lng", "customer_lat", "customer_lng")
    return sales.withColumn("distance_km", great_circle_km(*coordinates)).drop(
        *coordinates
    )
