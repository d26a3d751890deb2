"""Customer retention and RFM reports. Customers are grouped by ID across SCD2 versions; void orders are excluded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import month_start
from starmart.functions.numbers import MONEY_TYPE, total
from starmart.functions.orders import is_revenue_status
from starmart.operators.ranking import exact_percentiles, histogram
from starmart.plans.sales import Sales
from starmart.sources.scratch import materialize

_QUINTILE_PERCENTILES = (20, 40, 60, 80)


def cohort_retention(sales: Sales) -> DataFrame:
    """Return monthly active customers, retention and revenue for each cohort, defined by first purchase month."""
    customer_months = (
        sales.totals("customer_id", "order_status", "purchase_date", "price")
        .where(is_revenue_status())
        .groupBy("customer_id", month_start("purchase_date").alias("month"))
        .agg(F.sum("price").alias("spent"))
    )
    # In both windows, each partition holds at most one row per calendar month.
    cohorts = (
        customer_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"), total("spent").alias("revenue"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
    )
    retention = "active_customers / cohort_size AS retention"
    return cohorts.selectExpr(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        retention,
        "revenue",
    )


def customer_rfm(sales: Sales) -> DataFrame:
    """Return each customer's recency, frequency and monetary (RFM) values, with quintile scores from 1 to 5 (best).

    Scores are derived from four exact percentile thresholds, which avoids sorting the customers.
    """
    customers = materialize(
        sales.totals(
            "customer_id", "order_id", "order_status", "purchase_date", "price"
        )
        .where(is_revenue_status())
        .groupBy("customer_id")
        .agg(
            F.unix_date(F.max("purchase_date")).alias("last_day"),
            F.count_distinct("order_id").alias("frequency"),
            total("price").alias("monetary"),
        )
    )
    score_measures = {
        "r_score": "last_day",
        "f_score": "frequency",
        "m_score": "monetary",
    }
    values = customers.selectExpr(
        *(f"CAST({name} AS {MONEY_TYPE}) AS {name}" for name in score_measures.values())
    )
    frequencies = histogram(
        values.unpivot([], None, "measure", "value"), ["measure"], "value"
    )
    percentiles = exact_percentiles(
        frequencies, ["measure"], "value", (*_QUINTILE_PERCENTILES, 100)
    )
    thresholds = {row.measure: row for row in percentiles.collect()}

    def compute_score(measure: str) -> Column:
        quintiles = (
            [
                thresholds[measure][f"p{percentile}"]
                for percentile in _QUINTILE_PERCENTILES
            ]
            if thresholds
            else []
        )
        return sum(
            ((F.col(measure) > threshold).cast("int") for threshold in quintiles),
            F.lit(1),
        )

    latest_day = int(thresholds["last_day"].p100) if thresholds else 0
    return customers.select(
        "customer_id",
        (latest_day - F.col("last_day")).alias("recency_days"),
        "frequency",
        "monetary",
        *(
            compute_score(measure).alias(name)
            for name, measure in score_measures.items()
        ),
    )
