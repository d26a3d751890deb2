"""Schema definitions for the source and warehouse tables."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from enum import Enum, auto

# Sentinel expiry date for the current version of an SCD Type 2 record.
OPEN_END_DATE = date(9999, 12, 31)

# Schemas of the nine sources, with columns in file order.
SOURCE_COLUMNS: Mapping[str, Mapping[str, str]] = {
    "orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "timestamp_ntz",
        "order_delivered_customer_date": "timestamp_ntz",
        "order_estimated_delivery_date": "timestamp_ntz",
    },
    "order_items": {
        "order_id": "string",
        "order_item_id": "smallint",
        "product_id": "string",
        "seller_id": "string",
        "price": "decimal(10,2)",
        "freight_value": "decimal(10,2)",
    },
    "payments": {
        "order_id": "string",
        "payment_type": "string",
        "payment_installments": "smallint",
        "payment_value": "decimal(10,2)",
    },
    "reviews": {
        "order_id": "string",
        "review_score": "smallint",
        "review_comment_message": "string",
        "review_creation_date": "timestamp_ntz",
    },
    "customers": {
        "customer_id": "string",
        "customer_zip_code_prefix": "bigint",
        "customer_city": "string",
        "customer_state": "string",
    },
    "products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_weight_g": "double",
        "product_length_cm": "double",
        "product_height_cm": "double",
        "product_width_cm": "double",
    },
    "sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "bigint",
        "seller_city": "string",
        "seller_state": "string",
    },
    "geolocation": {
        "geolocation_zip_code_prefix": "bigint",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
    },
    "categories": {"string_field_0": "string", "string_field_1": "string"},
}

# Sources delivered as dated extracts, and the subset that is assigned a `row_id` at ingestion.
DATED_SOURCES = (
    "orders",
    "order_items",
    "payments",
    "reviews",
    "customers",
    "products",
    "sellers",
)
NUMBERED_SOURCES = ("customers", "products", "sellers")

# Schemas of the Parquet input tables in a data directory.
INPUT_TABLES: Mapping[str, Mapping[str, str]] = {
    **{
        f"raw_{source}": {
            **({"row_id": "bigint"} if source in NUMBERED_SOURCES else {}),
            **columns,
            **({"extract_date": "date"} if source in DATED_SOURCES else {}),
        }
        for source, columns in SOURCE_COLUMNS.items()
    },
    "raw_order_updates": {
        "row_id": "bigint",
        "order_id": "string",
        "order_status": "string",
        "order_delivered_customer_date": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
    "landing_files": {
        "file_id": "bigint",
        "source_name": "string",
        "file_name": "string",
        "content": "string",
    },
    "audit_history": {
        "log_id": "bigint",
        "batch_id": "string",
        "table_name": "string",
        "rows_inserted": "int",
        "rows_updated": "int",
        "rows_skipped": "int",
        "status": "string",
        "run_at": "timestamp_ntz",
        "notes": "string",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


class BatchDefault(Enum):
    """Column defaults that depend on the batch being loaded."""

    LOAD_DATE = auto()
    LOAD_TIME = auto()


@dataclass(frozen=True)
class Field:
    """A column definition. ``varchar(n)`` is stored as a string, and its length is validated separately."""

    name: str
    declared_type: str
    required: bool = False
    unique: bool = False
    default: object = None
    parent: "TableSpec | None" = None

    @property
    def max_length(self) -> int | None:
        varchar_match = re.fullmatch(r"varchar\((\d+)\)", self.declared_type)
        return int(varchar_match[1]) if varchar_match else None

    @property
    def stored_type(self) -> str:
        return "string" if self.max_length else self.declared_type


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A warehouse table definition.

    `fields` are the public columns. `bookkeeping` holds internal metadata columns that let a load rerun, amend
    or roll back a batch using only the stored table. Rows are overwritten by partition, on `partition_column`.
    For an SCD Type 2 dimension, `versioned_by` names the natural key.
    """

    name: str
    fields: tuple[Field, ...]
    bookkeeping: tuple[Field, ...] = ()
    partition_column: str | None = None
    versioned_by: str | None = None

    @property
    def short_name(self) -> str:
        return self.name.rpartition(".")[2]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def stored_fields(self) -> tuple[Field, ...]:
        return self.fields + self.bookkeeping

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


def _primary_key(name: str, declared_type: str = "bigint") -> Field:
    return Field(name, declared_type, required=True, unique=True)


_BATCH_ID = Field("etl_batch_id", "varchar(30)")
_LOADED_AT = Field(
    "etl_loaded_at", "timestamp_ntz", required=True, default=BatchDefault.LOAD_TIME
)
_LOAD_DATE = Field("load_date", "date")
_VALIDITY_FIELDS = (
    Field("effective_date", "date", required=True, default=BatchDefault.LOAD_DATE),
    Field("expiry_date", "date", required=True, default=OPEN_END_DATE),
    Field("is_current", "boolean", required=True, default=True),
    Field("row_hash", "varchar(64)"),
)
_VERSION_LINEAGE_FIELDS = (
    Field("version_no", "int", default=1),
    _BATCH_ID,
    Field("closed_by_batch_id", "varchar(30)"),
)

# The eight star schema tables, with their column order, sizes, constraints and defaults.
DIM_DATE = TableSpec(
    "dw.dim_date",
    (
        _primary_key("date_key", "int"),
        Field("full_date", "date", required=True, unique=True),
        Field("day_of_week", "smallint"),
        Field("day_name", "varchar(10)"),
        Field("day_of_month", "smallint"),
        Field("day_of_year", "smallint"),
        Field("week_of_year", "smallint"),
        Field("month_num", "smallint"),
        Field("month_name", "varchar(10)"),
        Field("quarter", "smallint"),
        Field("year", "smallint"),
        Field("is_weekend", "boolean"),
        Field("is_holiday", "boolean", default=False),
    ),
    bookkeeping=(Field("added_on", "date"), _BATCH_ID),
    partition_column="etl_batch_id",
)

DIM_CUSTOMER = TableSpec(
    "dw.dim_customer",
    (
        _primary_key("customer_key"),
        Field("customer_id", "varchar(50)", required=True),
        Field("customer_city", "varchar(100)"),
        Field("customer_state", "varchar(2)"),
        Field("customer_zip_code", "varchar(10)"),
        Field("latitude", "decimal(9,6)"),
        Field("longitude", "decimal(9,6)"),
        *_VALIDITY_FIELDS,
    ),
    bookkeeping=_VERSION_LINEAGE_FIELDS,
    partition_column="etl_batch_id",
    versioned_by="customer_id",
)

DIM_PRODUCT = TableSpec(
    "dw.dim_product",
    (
        _primary_key("product_key"),
        Field("product_id", "varchar(50)", required=True),
        Field("product_category", "varchar(100)"),
        Field("product_name_length", "smallint"),
        Field("product_description_len", "int"),
        Field("product_photos_qty", "smallint"),
        Field("product_weight_g", "decimal(10,2)"),
        Field("product_length_cm", "decimal(8,2)"),
        Field("product_height_cm", "decimal(8,2)"),
        Field("product_width_cm", "decimal(8,2)"),
        *_VALIDITY_FIELDS,
    ),
    bookkeeping=_VERSION_LINEAGE_FIELDS,
    partition_column="etl_batch_id",
    versioned_by="product_id",
)

DIM_SELLER = TableSpec(
    "dw.dim_seller",
    (
        _primary_key("seller_key"),
        Field("seller_id", "varchar(50)", required=True, unique=True),
        Field("seller_city", "varchar(100)"),
        Field("seller_state", "varchar(2)"),
        Field("seller_zip_code", "varchar(10)"),
    ),
    bookkeeping=(_LOAD_DATE, _BATCH_ID),
    partition_column="etl_batch_id",
)

DIM_PAYMENT_TYPE = TableSpec(
    "dw.dim_payment_type",
    (
        _primary_key("payment_type_key"),
        Field("payment_type", "varchar(30)", required=True, unique=True),
    ),
    bookkeeping=(_LOAD_DATE, _BATCH_ID),
    partition_column="etl_batch_id",
)

FACT_ORDERS = TableSpec(
    "dw.fact_orders",
    (
        _primary_key("order_key"),
        Field("order_id", "varchar(50)", required=True),
        Field("order_item_id", "smallint", required=True),
        Field("customer_key", "bigint", required=True, parent=DIM_CUSTOMER),
        Field("product_key", "bigint", required=True, parent=DIM_PRODUCT),
        Field("seller_key", "bigint", required=True, parent=DIM_SELLER),
        Field("order_purchase_date_key", "int", required=True, parent=DIM_DATE),
        Field("order_delivered_date_key", "int", parent=DIM_DATE),
        Field("payment_type_key", "bigint", parent=DIM_PAYMENT_TYPE),
        Field("price", "decimal(10,2)", required=True),
        Field("freight_value", "decimal(10,2)"),
        Field("payment_value", "decimal(20,2)"),
        Field("payment_installments", "smallint"),
        Field("review_score", "smallint"),
        Field("delivery_days", "int"),
        Field("order_status", "varchar(20)"),
        _LOADED_AT,
        _BATCH_ID,
    ),
    bookkeeping=(
        _LOAD_DATE,
        Field("purchase_month", "date"),
        Field("estimated_date", "date"),
        Field("updated_at", "timestamp_ntz"),
        Field("update_row_id", "bigint"),
    ),
    partition_column="etl_batch_id",
)

FACT_RETURNS = TableSpec(
    "dw.fact_returns",
    (
        _primary_key("return_key"),
        Field("order_id", "varchar(50)", required=True),
        Field("customer_key", "bigint", parent=DIM_CUSTOMER),
        Field("product_key", "bigint", parent=DIM_PRODUCT),
        Field("cancel_date_key", "int", parent=DIM_DATE),
        Field("original_price", "decimal(10,2)"),
        Field("review_score", "smallint"),
        Field("cancellation_reason", "varchar(50)", default="customer_request"),
        _LOADED_AT,
    ),
    bookkeeping=(Field("order_key", "bigint"), _BATCH_ID),
    partition_column="etl_batch_id",
)

AUDIT_LOG = TableSpec(
    "dw.etl_audit_log",
    (
        _primary_key("log_id"),
        Field("batch_id", "varchar(30)", required=True),
        Field("table_name", "varchar(60)", required=True),
        Field("rows_inserted", "bigint", default=0),
        Field("rows_updated", "bigint", default=0),
        Field("rows_skipped", "bigint", default=0),
        Field("status", "varchar(20)", default="success"),
        Field("run_at", "timestamp_ntz", required=True, default=BatchDefault.LOAD_TIME),
        Field("notes", "string"),
    ),
)

STAR_SCHEMA = (
    DIM_DATE,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    DIM_PAYMENT_TYPE,
    FACT_ORDERS,
    FACT_RETURNS,
    AUDIT_LOG,
)
LOAD_ORDER = (
    DIM_DATE,
    DIM_PAYMENT_TYPE,
    DIM_SELLER,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ORDERS,
)

# Optional tables derived from the sources or the star schema.
DIM_GEOGRAPHY = TableSpec(
    "dw.dim_geography",
    (
        _primary_key("geography_key"),
        Field("zip_code", "varchar(10)", required=True, unique=True),
        Field("city", "varchar(100)"),
        Field("state", "varchar(2)"),
        Field("spellings", "bigint"),
        Field("latitude", "double"),
        Field("longitude", "double"),
    ),
)

FACT_ORDER_SUMMARY = TableSpec(
    "dw.fact_order_summary",
    (
        _primary_key("order_id", "varchar(50)"),
        Field("purchase_date", "date", required=True),
        Field("line_items", "bigint"),
        Field("products", "bigint"),
        Field("sellers", "bigint"),
        Field("total_price", "decimal(20,2)"),
        Field("total_freight", "decimal(20,2)"),
        Field("payment_value", "decimal(20,2)"),
        Field("review_score", "smallint"),
        Field("delivery_days", "int"),
        Field("delivered", "boolean"),
    ),
)

FACT_ORDER_MILESTONES = TableSpec(
    "dw.fact_order_milestones",
    (
        _primary_key("order_id", "varchar(50)"),
        *(
            Field(f"{event}_at", "timestamp_ntz")
            for event in ("purchased", "shipped", "delivered", "canceled")
        ),
        *(
            Field(duration_col, "int")
            for duration_col in ("days_to_ship", "days_in_transit", "days_to_deliver")
        ),
        Field("canceled_after_delivery", "boolean"),
    ),
)

_MONTHLY_METRIC_FIELDS = (
    Field("line_items", "bigint"),
    Field("gross_revenue", "decimal(20,2)"),
    Field("order_count", "bigint"),
)
MONTHLY_SUMMARY = TableSpec(
    "dw.monthly_summary",
    (_primary_key("purchase_month", "date"), *_MONTHLY_METRIC_FIELDS),
    partition_column="purchase_month",
)
MONTHLY_REFRESHES = TableSpec(
    "dw.monthly_summary_refreshes",
    (
        _LOAD_DATE,
        Field("purchase_month", "date"),
        Field("new_lines", "bigint"),
        *_MONTHLY_METRIC_FIELDS,
    ),
    bookkeeping=(_BATCH_ID,),
    partition_column="etl_batch_id",
)


def _input_fields(table: str) -> tuple[Field, ...]:
    return tuple(Field(*column) for column in INPUT_TABLES[table].items())


def _member_quarantine_spec(name: str) -> TableSpec:
    fields = (
        Field("reason", "string"),
        Field("member_id", "string"),
        Field("record", "string"),
        _BATCH_ID,
    )
    return TableSpec(f"quarantine.{name}", fields, partition_column="etl_batch_id")


REJECTED_CUSTOMERS = _member_quarantine_spec("customers")
REJECTED_PRODUCTS = _member_quarantine_spec("products")
REJECTED_SELLERS = _member_quarantine_spec("sellers")
REJECTED_LINES = TableSpec(
    "quarantine.order_lines",
    (
        Field("order_id", "string"),
        Field("order_item_id", "smallint"),
        Field("customer_id", "string"),
        Field("product_id", "string"),
        Field("seller_id", "string"),
        Field("price", "decimal(10,2)"),
        Field("freight_value", "decimal(10,2)"),
        Field("extract_date", "date"),
        Field("reason", "string"),
        Field("fatal", "boolean"),
        _BATCH_ID,
    ),
    partition_column="etl_batch_id",
)
# Items whose key couldn't be loaded yet. `settled_through` is the load's last extract date, or a full load's batch ID.
PENDING_ITEMS = TableSpec(
    "quarantine.waiting_items",
    (*_input_fields("raw_order_items"), Field("settled_through", "string")),
    partition_column="settled_through",
)
# Order data from each file drop, archived for late-arriving items. Daily drops also archive their
# items, which are reprocessed after a rollback.
DAILY_ARCHIVE = {
    name: TableSpec(
        f"archive.{name}",
        (*_input_fields(f"raw_{name}"), _BATCH_ID),
        partition_column="etl_batch_id",
    )
    for name in ("orders", "payments", "reviews", "order_items")
}
DROP_ARCHIVE = {
    name: spec for name, spec in DAILY_ARCHIVE.items() if name != "order_items"
}
DROP_RECEIPTS = TableSpec(
    "archive.drop_receipts",
    (Field("fingerprint", "string"), _LOAD_DATE, _BATCH_ID),
    partition_column="etl_batch_id",
)
REJECTED_UPDATES = TableSpec(
    "quarantine.order_updates",
    (*_input_fields("raw_order_updates"), Field("reason", "string"), _BATCH_ID),
    partition_column="etl_batch_id",
)
