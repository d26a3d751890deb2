"""Check source data against the warehouse's constraints. Each check returns its findings as a DataFrame."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import in_calendar
from starmart.operators.constraints import (
    count_rule_violations,
    exceeds_limit,
    null_counts,
    find_orphans,
    find_duplicate_keys,
)
from starmart.operators.joins import union_all
from starmart.plans.lines import (
    MEMBERS,
    validate_source_lines,
    get_member_arrival_dates,
)
from starmart.plans.members import PRODUCT_MEASURES, translate_categories
from starmart.schemas import (
    DIM_CUSTOMER,
    DIM_PAYMENT_TYPE,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_ORDERS,
    Field,
    TableSpec,
)
from starmart.sources.extracts import Sources


def _map_target_fields(
    spec: TableSpec, *columns: str, **renamed: str
) -> dict[str, Field]:
    return {
        source: spec.field(target)
        for source, target in ({name: name for name in columns} | renamed).items()
    }


# For each source, the columns that map to a warehouse column with a size limit.
SIZED_COLUMNS: Mapping[str, Mapping[str, Field]] = {
    "orders": _map_target_fields(FACT_ORDERS, "order_id", "order_status"),
    "payments": _map_target_fields(DIM_PAYMENT_TYPE, "payment_type"),
    "customers": _map_target_fields(
        DIM_CUSTOMER,
        "customer_id",
        "customer_city",
        "customer_state",
        customer_zip_code_prefix="customer_zip_code",
    ),
    "sellers": _map_target_fields(
        DIM_SELLER,
        "seller_id",
        "seller_city",
        "seller_state",
        seller_zip_code_prefix="seller_zip_code",
    ),
    "products": _map_target_fields(
        DIM_PRODUCT,
        "product_id",
        *PRODUCT_MEASURES,
        product_category_name="product_category",
    ),
}

NATURAL_KEYS = {
    "orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "sellers": ("seller_id",),
    "categories": ("string_field_0",),
}

# Foreign keys as (child source, key column, parent source).
REFERENCES = (
    ("order_items", "order_id", "orders"),
    ("payments", "order_id", "orders"),
    ("reviews", "order_id", "orders"),
    ("orders", "customer_id", "customers"),
    ("order_items", "product_id", "products"),
    ("order_items", "seller_id", "sellers"),
)
CALENDAR_REFERENCES = ("order_purchase_timestamp", "order_delivered_customer_date")


def required_columns(sources: Sources) -> DataFrame:
    """Count the candidate rows and nulls for each required warehouse column populated from the sources."""
    candidates = {
        f"dw.dim_{member}": sources[f"{member}s"].select(f"{member}_id")
        for member in MEMBERS
    }
    candidates[FACT_ORDERS.name] = validate_source_lines(sources).select(
        "order_item_id",
        "price",
        *(F.col(f"{member}_arrived").alias(f"{member}_key") for member in MEMBERS),
        F.when(in_calendar("purchase_date"), True).alias("order_purchase_date_key"),
    )
    counts = (
        null_counts(df, df.columns).select(F.lit(table), "*")
        for table, df in candidates.items()
    )
    return union_all(
        df.toDF("table_name", "column_name", "rows_checked", "null_rows")
        for df in counts
    )


def unique_keys(sources: Sources) -> DataFrame:
    """Find duplicate natural keys. One variant means exact duplicates; more than one means conflicting rows."""

    def check_source(source: str, key: tuple[str, ...]) -> DataFrame:
        duplicates = find_duplicate_keys(
            sources[source].drop("row_id", "extract_date"), key
        )
        item_no = key[1] if len(key) > 1 else "CAST(NULL AS smallint)"
        return duplicates.selectExpr(
            f"'raw_{source}' AS table_name",
            f"{key[0]} AS key_value",
            f"{item_no} AS item_no",
            "row_count",
            "variants",
        )

    return union_all(check_source(source, key) for source, key in NATURAL_KEYS.items())


def foreign_keys(sources: Sources) -> DataFrame:
    """Find references to missing orders, members or calendar dates, with their row count and first extract date."""

    def count_references(df: DataFrame, value: Column) -> DataFrame:
        return df.groupBy(value.alias("missing_value")).agg(
            F.count("*").alias("orphan_rows"),
            F.min("extract_date").alias("first_extract"),
        )

    findings = {
        (source, column): find_orphans(
            count_references(sources[source], F.col(column)),
            "missing_value",
            sources[parent],
            column,
        )
        for source, column, parent in REFERENCES
    }
    for column in CALENDAR_REFERENCES:
        date_expr = f"CAST({column} AS date)"
        findings["orders", column] = count_references(
            sources["orders"].where(~in_calendar(date_expr)),
            F.expr(f"string({date_expr})"),
        )
    return union_all(
        orphans.selectExpr(
            f"'raw_{source}' AS table_name", f"'{column}' AS column_name", "*"
        )
        for (source, column), orphans in findings.items()
    )


def build_limit_rules(
    sources: Sources, source: str
) -> tuple[DataFrame, dict[str, Column]]:
    """Return a source's rows and, for each size-limited column, a predicate that flags values over the limit."""
    df = sources[source]
    values = {name: F.col(name) for name in SIZED_COLUMNS[source]}
    if source == "products":
        df = translate_categories(df, sources["categories"])
        values["product_category_name"] = F.col("product_category")
    return df, {
        name: exceeds_limit(values[name], field)
        for name, field in SIZED_COLUMNS[source].items()
    }


def column_limits(sources: Sources) -> DataFrame:
    """Count each size-limited column's non-null values and those too long or too large for the warehouse."""
    counts = (
        count_rule_violations(*build_limit_rules(sources, source)).select(
            F.lit(f"raw_{source}"), "*"
        )
        for source in SIZED_COLUMNS
    )
    return union_all(
        df.toDF("table_name", "column_name", "values_checked", "violations")
        for df in counts
    )


def find_late_arriving_members(sources: Sources) -> DataFrame:
    """Find dimension members that arrived after an order first referenced them, or that never arrived."""
    source_by_foreign_key = {column: source for source, column, _ in REFERENCES}

    def check_dimension(member: str, arrivals: DataFrame) -> DataFrame:
        id_column = f"{member}_id"
        referencing_df = sources[source_by_foreign_key[id_column]].where(
            f"{id_column} IS NOT NULL"
        )
        reference_counts = referencing_df.groupBy(id_column, "extract_date").count()
        return (
            reference_counts.join(arrivals, id_column, "left")
            .where("arrived IS NULL OR extract_date < arrived")
            .groupBy(id_column, "arrived")
            .agg(
                F.min("extract_date").alias("first_needed"),
                F.sum("count").alias("waiting_rows"),
            )
            .selectExpr(
                f"'{member}' AS member_type",
                f"{id_column} AS member_id",
                "first_needed",
                "arrived",
                "datediff(arrived, first_needed) AS days_late",
                "waiting_rows",
            )
        )

    return union_all(
        check_dimension(member, arrivals)
        for member, arrivals in get_member_arrival_dates(sources).items()
    )
