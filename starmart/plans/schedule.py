"""Compute the date on which incremental loads would load each order line, without running those loads."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import in_calendar
from starmart.operators.joins import look_up_by_distinct_keys, with_group_minimum
from starmart.plans.lines import ITEM_MEMBER_IDS, LINE_KEY, MEMBERS, with_arrival_dates
from starmart.session import run_concurrently


def with_ready_dates(
    items: DataFrame,
    headers: DataFrame,
    arrivals: Mapping[str, DataFrame],
    has_calendar_date: Column,
    per_key: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Add the ready dates that `with_load_schedule` needs to the items and order headers.

    `has_calendar_date` indicates whether the purchase date exists in the calendar. A row is ready once it and its
    dimension members have arrived. An incremental load picks up a key on the first date on which any item row with
    that key and any row of its order are ready, so each side of the join is computed independently.
    If `per_key` is false, each row gets its own date and the caller must then apply `with_earliest_ready_date`.
    """

    def with_item_arrivals(df: DataFrame) -> DataFrame:
        return look_up_by_distinct_keys(
            df,
            ITEM_MEMBER_IDS,
            lambda ids: with_arrival_dates(ids, arrivals, "seller", "product"),
        )

    def with_customer_arrival(df: DataFrame) -> DataFrame:
        return with_arrival_dates(df, arrivals, "customer")

    is_complete = F.expr("order_item_id IS NOT NULL AND price IS NOT NULL")
    item_ready_date = F.when(
        is_complete,
        _greatest_or_null("extract_date", "product_arrived", "seller_arrived"),
    )
    order_ready_date = F.when(
        has_calendar_date, _greatest_or_null("order_extract_date", "customer_arrived")
    )
    if not per_key:
        items = with_item_arrivals(items).withColumn("item_ready_on", item_ready_date)
        return items, with_customer_arrival(headers).withColumn(
            "order_ready_on", order_ready_date
        )
    tasks = [
        partial(
            with_group_minimum,
            items,
            LINE_KEY,
            "item_ready_on",
            item_ready_date,
            with_item_arrivals,
        ),
        partial(
            with_group_minimum,
            headers,
            ["order_id"],
            "order_ready_on",
            order_ready_date,
            with_customer_arrival,
        ),
    ]
    return tuple(run_concurrently(items.sparkSession, tasks))


def with_earliest_ready_date(
    items: DataFrame, headers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Set each row's ready date to its key's minimum, reusing the join's shuffle. Each order must fit in one task."""

    def with_min_date(df: DataFrame, date_column: str, *keys: str) -> DataFrame:
        partitioned = df.where("order_id IS NOT NULL").repartition("order_id")
        return partitioned.withColumn(
            date_column, F.min(date_column).over(Window.partitionBy(*keys))
        )

    return with_min_date(items, "item_ready_on", *LINE_KEY), with_min_date(
        headers, "order_ready_on", "order_id"
    )


def with_load_schedule(lines: DataFrame, first_load_date: date = date.min) -> DataFrame:
    """Add incremental load dates to the order lines built by joining the outputs of `with_ready_dates`.

    `seen_on` is the first load in which both the item row and the order row are available. `key_loaded_on` is the
    load that inserts the lines with that order id and item number that are ready by then. Later loads skip the key.
    """
    first_load_sql = f"DATE '{first_load_date}'"
    return lines.withColumns(
        {
            "seen_on": _greatest_or_null(
                "extract_date", "order_extract_date", first_load_sql
            ),
            "key_loaded_on": _greatest_or_null(
                "item_ready_on", "order_ready_on", first_load_sql
            ),
        }
    )


def is_loaded() -> Column:
    """Return whether a line from `with_load_schedule` is ready when its key is loaded, given the default calendar."""
    ready_on = _greatest_or_null(
        "seen_on", *(f"{member}_arrived" for member in MEMBERS)
    )
    return (
        (ready_on == F.col("key_loaded_on"))
        & F.isnotnull("price")
        & in_calendar("purchase_date")
    )


def _greatest_or_null(*date_exprs: str) -> Column:
    """Return the latest of the given dates, or null if any of them is null."""
    all_not_null = " AND ".join(f"{date_expr} IS NOT NULL" for date_expr in date_exprs)
    return F.expr(
        f"CASE WHEN {all_not_null} THEN greatest({', '.join(date_exprs)}) END"
    )
