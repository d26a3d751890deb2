"""Reconcile independently computed row counts and amounts, and report the discrepancies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import in_calendar
from starmart.functions.numbers import MONEY_TYPE, amount_or_zero, total
from starmart.operators.joins import spread_join, union_all
from starmart.plans.lines import build_order_headers, get_member_arrival_dates
from starmart.sources.extracts import Sources


def fact_load(sources: Sources) -> DataFrame:
    """Reconcile each extract's item counts and price totals: items - orphans + extras = loaded + rejected.

    An item yields one line per matching order row. Order rows are counted per order, so the lines are never built.
    """
    arrivals = get_member_arrival_dates(sources)
    order_counts = (
        spread_join(
            build_order_headers(sources["orders"]),
            arrivals["customer"],
            "customer_id",
            "left",
        )
        .groupBy("order_id")
        .agg(
            F.count("*").alias("order_rows"),
            F.count_if(F.isnotnull("arrived") & in_calendar("purchase_date")).alias(
                "sound_rows"
            ),
        )
    )
    items = spread_join(
        sources["order_items"], order_counts, "order_id", "left"
    ).fillna(0, ["order_rows", "sound_rows"])
    for member in ("product", "seller"):
        items = spread_join(
            items,
            arrivals[member].toDF(f"{member}_id", f"{member}_arrived"),
            f"{member}_id",
            "left",
        )

    required_columns = ("product_arrived", "seller_arrived", "order_item_id", "price")
    is_valid = " AND ".join(f"{name} IS NOT NULL" for name in required_columns)
    loaded_count_expr = f"IF({is_valid}, sound_rows, 0)"
    count_exprs = {
        "item_rows": "1",
        "orphan_rows": "int(order_rows = 0)",
        "extra_lines": "greatest(order_rows - 1, 0)",
        "loaded_lines": loaded_count_expr,
        "rejected_lines": f"order_rows - {loaded_count_expr}",
    }
    counts = [
        F.expr(f"sum({count_expr}) AS {name}")
        for name, count_expr in count_exprs.items()
    ]
    price_totals = [
        amount_or_zero(F.expr(f"sum(price * ({count_expr}))")).alias(
            f"{name.partition('_')[0]}_price"
        )
        for name, count_expr in count_exprs.items()
    ]
    return items.groupBy("extract_date").agg(*counts, *price_totals)


def order_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Find orders whose payments differ from their price plus freight, or that have no items or no payments."""
    billed = items.selectExpr(
        "order_id", "coalesce(price, 0) + coalesce(freight_value, 0) AS billed"
    )
    paid = payments.selectExpr("order_id", "coalesce(payment_value, 0) AS paid")
    finding = (
        F.when(F.isnull("paid"), "no_payment")
        .when(F.isnull("billed"), "no_items")
        .when(F.col("difference") < 0, "underpaid")
        .when(F.col("difference") > 0, "overpaid")
    )
    return (
        union_all([billed, paid])
        .where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(total("billed").alias("billed"), total("paid").alias("paid"))
        .withColumn(
            "difference",
            (amount_or_zero("paid") - amount_or_zero("billed")).cast(MONEY_TYPE),
        )
        .withColumn("finding", finding)
        .where("finding IS NOT NULL")
    )
