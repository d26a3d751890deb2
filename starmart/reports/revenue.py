"""Revenue and payments over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import date_series, month_start
from starmart.functions.numbers import (
    MONEY_TYPE,
    amount_or_zero,
    safe_divide,
    total,
    sum_or_zero,
)
from starmart.functions.orders import is_revenue_status, is_canceled
from starmart.operators.joins import spread_join, union_all
from starmart.operators.ordered import OrderedGroups, group_sum, preceding_sum
from starmart.plans.sales import Sales
from starmart.sources.scratch import materialize

DAYS_IN_52_WEEKS = 364


def revenue_cube(sales: Sales) -> DataFrame:
    """Build a cube of revenue, line items and exact order counts over year, customer state and product category.

    `rolled_up` is the grouping ID, a bitmask of the rolled-up dimensions (year = 4, state = 2, category = 1). It
    distinguishes subtotals from rows with a null state or category.
    """
    dims = ("year", "customer_state", "product_category")
    # Pre-aggregate to at most one row per order and cube cell, regardless of the order's line item count.
    per_order = materialize(
        sales(
            "order_id",
            "order_status",
            "purchase_date",
            "customer_state",
            "product_category",
            "price",
        )
        .where(is_revenue_status())
        .withColumn("year", F.year("purchase_date").cast("smallint"))
        .groupBy(*dims, "order_id")
        .agg(F.sum("price").alias("price"), F.count("*").alias("lines"))
    )
    totals = per_order.cube(*dims).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("price").alias("price"),
        F.sum("lines").alias("lines"),
    )
    # Deduplicate cube cells per order, then count them. A distinct count would hold every order ID eight times.
    cells = F.concat(
        *(
            F.collect_set(_cube_cell(dims, grouping_id))
            for grouping_id in range(2 ** len(dims))
        )
    )
    order_cells = (
        per_order.repartition("order_id").groupBy("order_id").agg(cells.alias("cells"))
    )
    combined = union_all(
        [totals, order_cells.select(F.inline("cells"), F.lit(1).alias("orders"))]
    )
    return combined.groupBy("rolled_up", *dims).agg(
        total("price").alias("revenue"),
        F.sum("lines").alias("line_items"),
        F.count("orders").alias("orders"),
    )


def _cube_cell(dims: tuple[str, ...], grouping_id: int) -> Column:
    """Build a row's cube cell for `grouping_id`: dimensions whose bit is set are null (last dimension = lowest bit)."""
    grouped_flags = (bit == "0" for bit in f"{grouping_id:0{len(dims)}b}")
    values = (
        F.when(F.lit(is_grouped), F.col(dim)).alias(dim)
        for dim, is_grouped in zip(dims, grouped_flags)
    )
    return F.struct(F.lit(grouping_id).alias("rolled_up"), *values)


def daily_revenue_trend(sales: Sales) -> DataFrame:
    """Return revenue for every calendar day, with rolling 7-day and year-to-date totals and a 52-week lag."""
    facts = sales.totals("order_status", "purchase_date", "price").where(
        is_revenue_status()
    )
    daily_revenue = facts.groupBy(F.col("purchase_date").alias("full_date")).agg(
        F.sum("price").alias("revenue")
    )
    all_days = date_series(facts.sparkSession).join(daily_revenue, "full_date", "left")
    # These windows stay small: they have one row per calendar day, regardless of the size of the fact table.
    day_window = Window.orderBy("full_date")
    ytd_window = Window.partitionBy(F.year("full_date")).orderBy("full_date")
    return all_days.select(
        "full_date", amount_or_zero("revenue").alias("revenue")
    ).withColumns(
        {
            "revenue_7d": F.sum("revenue")
            .over(day_window.rowsBetween(-6, 0))
            .cast(MONEY_TYPE),
            "revenue_ytd": F.sum("revenue").over(ytd_window).cast(MONEY_TYPE),
            "revenue_year_ago": F.lag("revenue", DAYS_IN_52_WEEKS).over(day_window),
        }
    )


def payment_mix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate payments by purchase month, payment type and installment band. Each payment is counted once."""
    order_months = (
        orders.where("order_purchase_timestamp IS NOT NULL")
        .groupBy("order_id")
        .agg(
            month_start(F.min("order_purchase_timestamp").cast("date")).alias(
                "purchase_month"
            )
        )
    )
    bands = {
        "amount_single": "payment_installments = 1",
        "amount_2_to_6": "payment_installments BETWEEN 2 AND 6",
        "amount_7_up": "payment_installments >= 7",
        "amount_unknown": "payment_installments IS NULL OR payment_installments < 1",
    }
    payment_totals = (
        spread_join(payments, order_months, "order_id")
        .groupBy("purchase_month", "payment_type")
        .agg(
            F.count("*").alias("payments"),
            sum_or_zero("payment_value").alias("amount"),
            *(
                sum_or_zero("payment_value", F.expr(condition)).alias(name)
                for name, condition in bands.items()
            ),
        )
    )
    month_amount = F.sum("amount").over(Window.partitionBy("purchase_month"))
    return payment_totals.withColumn(
        "month_share", safe_divide(F.col("amount"), month_amount)
    )


def allocate_payments(sales: Sales) -> DataFrame:
    """Allocate each order's payment pro rata across its products, so that product totals reconcile with payments.

    Allocations are weighted by positive `billed` amounts (price plus freight), falling back to `units` if the order
    has none. Running totals, rather than individual allocations, are truncated to whole cents, so no cents are lost.
    """
    order_products = materialize(
        sales("order_id", "product_id", "price", "freight_value", "payment_value")
        .groupBy("order_id", "product_id", "payment_value")
        .agg(
            F.count("*").alias("units"),
            total(F.expr("price + coalesce(freight_value, 0)")).alias("billed"),
        )
        .withColumn("cents", F.expr("greatest(bigint(billed * 100), 0)"))
    )
    running_totals = OrderedGroups.of(
        order_products, ["order_id"], ["product_id"]
    ).scan(
        cents_before=preceding_sum("cents"),
        all_cents=group_sum("cents"),
        units_before=preceding_sum("units"),
        all_units=group_sum("units"),
    )

    def prorate(weight_col: str) -> str:
        payment = "CAST(payment_value * 100 AS decimal(22,0))"
        cumulative = f"({weight_col}_before + {weight_col})"
        preceding = f"{weight_col}_before"
        return f"({payment} * {cumulative}) DIV all_{weight_col} - ({payment} * {preceding}) DIV all_{weight_col}"

    paid_expr = f"CAST(IF(all_cents > 0, {prorate('cents')}, {prorate('units')}) * 0.01 AS {MONEY_TYPE}) AS paid"
    return running_totals.rows.selectExpr(
        "order_id", "product_id", "units", "billed", paid_expr
    )


def category_return_rates(sales: Sales) -> DataFrame:
    """Compute return rates per product category and purchase quarter, treating canceled line items as returns."""
    quarterly_totals = (
        sales("product_category", "purchase_date", "order_status", "price")
        .groupBy(
            "product_category",
            F.year("purchase_date").cast("smallint").alias("year"),
            F.quarter("purchase_date").cast("smallint").alias("quarter"),
        )
        .agg(
            F.count("*").alias("line_items"),
            total("price").alias("ordered_value"),
            F.count_if(is_canceled()).alias("returned_lines"),
            sum_or_zero("price", is_canceled()).alias("returned_value"),
        )
    )
    return quarterly_totals.selectExpr(
        "*", "returned_lines / line_items AS return_rate"
    )
