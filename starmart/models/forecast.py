"""Top-down forecast of daily orders per state.

Most states have too few daily orders to show a trend or weekly seasonality. Both are therefore estimated from the
total across all states, and the forecast is allocated by each state's recent share of orders.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.models.linear import PREDICTION_DECIMALS
from starmart.plans.sales import Sales
from starmart.sources.scratch import materialize

# Half-life of a week's weight in the trend and weekly seasonality estimates.
TREND_HALF_LIFE_WEEKS = 26
# Half-life of an order's weight in its state's share.
SHARE_HALF_LIFE_DAYS = 120


def forecast_daily_orders(
    sales: Sales, start_date: date, horizon: int = 28
) -> DataFrame:
    """Forecast `horizon` days from `start_date` for each state with order history, using only earlier orders.

    Each row also has the actual count and a seasonal naive baseline: the same weekday of the last observed week.
    """
    daily_counts = materialize(
        sales.totals("order_id", "customer_state", "purchase_date")
        .where(
            F.isnotnull("customer_state")
            & (F.col("purchase_date") < start_date + timedelta(horizon))
        )
        .groupBy(
            "customer_state",
            F.datediff("purchase_date", F.lit(start_date)).alias("day"),
        )
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    history = daily_counts.where("day < 0")
    totals = dict(history.groupBy("day").sum("orders").collect())
    total_weight = sum(
        orders * 2 ** (day / SHARE_HALF_LIFE_DAYS)
        for day, orders in sorted(totals.items())
    )
    grid = (
        history.groupBy("customer_state")
        .agg(F.expr(f"sum(orders * pow(2, day / {SHARE_HALF_LIFE_DAYS})) AS weight"))
        .select(
            "*",
            F.posexplode(F.lit(forecast_total(totals, horizon))).alias("day", "total"),
        )
        .withColumn("day_last_week", F.expr("day % 7 - 7"))
    )
    actual = daily_counts.toDF("customer_state", "day", "actual_orders")
    naive = daily_counts.toDF("customer_state", "day_last_week", "naive_orders")
    joined_df = grid.join(actual, actual.columns[:2], "left").join(
        naive, naive.columns[:2], "left"
    )
    return joined_df.fillna(0).select(
        "customer_state",
        F.date_add(F.lit(start_date), "day").alias("forecast_date"),
        "actual_orders",
        "naive_orders",
        F.round(
            F.col("total") * F.col("weight") / total_weight, PREDICTION_DECIMALS
        ).alias("forecast_orders"),
    )


def forecast_total(
    totals: dict[int, int], horizon: int, half_life_weeks: float = TREND_HALF_LIFE_WEEKS
) -> list[float]:
    """Forecast a daily series ending at day -1 as the linear trend of its weekly sums times each weekday's share.

    All weeks are used, with exponentially decaying weights. The trend uses the median-based Theil-Sen estimator,
    so it is robust to a few weeks of peak demand.
    """
    num_weeks = max(1, -(min(totals, default=0) // 7))
    series = np.array(
        [totals.get(day, 0) for day in range(-7 * num_weeks, 0)], dtype=float
    ).reshape(num_weeks, 7)
    weekly_totals = series.sum(axis=1)
    week_offsets = np.arange(-num_weeks, 0)
    weights = 2 ** (week_offsets / half_life_weeks)
    earlier, later = np.triu_indices(num_weeks, k=1)
    slopes = (weekly_totals[later] - weekly_totals[earlier]) / (later - earlier)
    slope = (
        _weighted_median(slopes, weights[earlier] * weights[later])
        if num_weeks > 1
        else 0.0
    )
    level = _weighted_median(weekly_totals - slope * week_offsets, weights)
    weekday_shares = (weights @ series + 1) / (weights @ weekly_totals + 7)
    return [
        float(max(level + slope * (day // 7), 0.0) * weekday_shares[day % 7])
        for day in range(horizon)
    ]


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    return values[order][np.searchsorted(np.cumsum(weights[order]), weights.sum() / 2)]
