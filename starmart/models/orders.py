"""Order-level predictions. Each model trains on orders purchased before a cutoff date and scores the rest."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.orders import is_delivered, is_void
from starmart.models.linear import PREDICTION_DECIMALS, fit_probability, fit_ridge
from starmart.operators.joins import spread_join
from starmart.plans.sales import Sales, with_distance
from starmart.sources.scratch import materialize

# Smoothing strength: at this many orders, a seller's or week's mean has the same weight as the global mean.
_PRIOR_ORDERS = 10
# Longer durations are more often data errors than real delivery times.
_MAX_DAYS = 60
# Knots, in days late, of the piecewise-linear effect of lateness on the review score.
_LATENESS_KNOTS = (1, 4, 8, 15)


def _clip(value: Column, low: float, high: float) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def _log1p_non_negative(amount: Column) -> Column:
    return F.log1p(F.greatest(amount.cast("double"), F.lit(0.0)))


def predict_late_delivery(
    sales: Sales, geolocation: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return the late-delivery probability and actual label for orders with a known outcome.

    Features are those available at purchase: the promised lead time, distance, order size, and historical
    delivery times for the same sellers and the same week of the year.
    """
    dates = ("purchase_date", "estimated_date", "delivery_days")
    facts = with_distance(
        sales("order_id", "seller_id", "seller_zip_code", "customer_zip_code", *dates),
        geolocation,
    )
    shipments = materialize(
        facts.groupBy("order_id", "seller_id").agg(*_order_dedup_aggregates())
    )
    orders = materialize(_orders_with_outcome(shipments, cutoff_date))
    features_df = materialize(_with_delay_features(orders, shipments))

    features = [
        col
        for col in features_df.columns
        if col not in ("order_id", "trains", "late", "days_taken", "week")
    ]
    probability = fit_probability(features_df.where("trains"), features, "late")
    return features_df.where("NOT trains").select(
        "order_id",
        "late",
        F.round(probability, PREDICTION_DECIMALS).alias("late_probability"),
    )


def _order_dedup_aggregates() -> list[Column]:
    """Return aggregates that resolve conflicting values across an order's resent rows or its shipments."""
    max_aggs = (
        F.max(name).alias(name)
        for name in ("estimated_date", "delivery_days", "distance_km")
    )
    return [F.min("purchase_date").alias("purchase_date"), *max_aggs]


def _orders_with_outcome(shipments: DataFrame, cutoff_date: date) -> DataFrame:
    """Build order-level features. `days_taken` is populated only for training orders, flagged by `trains`."""
    promised_days = F.datediff("estimated_date", "purchase_date")
    is_training = F.col("purchase_date") < cutoff_date
    orders = shipments.groupBy("order_id").agg(
        *_order_dedup_aggregates(), F.count("*").alias("sellers")
    )
    return orders.where("delivery_days IS NOT NULL").select(
        "order_id",
        is_training.alias("trains"),
        F.expr("delivery_days > 0 AS late"),
        F.when(
            is_training, _clip(promised_days + F.col("delivery_days"), 0, _MAX_DAYS)
        ).alias("days_taken"),
        F.weekofyear("purchase_date").alias("week"),
        F.log1p(_clip(promised_days, 0, _MAX_DAYS)).alias("log_promised"),
        F.log("sellers").alias("log_sellers"),
        F.expr("coalesce(distance_km / 1000, 0) AS distance"),
        F.expr("double(distance_km IS NULL) AS distance_unknown"),
    )


def _with_delay_features(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Add per-week and per-seller delays relative to the mean delivery time, computed from training orders."""
    mean_days = orders.agg(F.avg("days_taken")).collect()[0][0] or 0.0
    delivery_times = orders.select("order_id", "days_taken")
    seller_orders = spread_join(
        shipments.select("order_id", "seller_id"), delivery_times, "order_id"
    )
    seller_delays = (
        _with_smoothed_delay(seller_orders, "seller_id", mean_days)
        .groupBy("order_id")
        .agg(
            F.max("delay").alias("worst_seller_delay"),
            F.avg("delay").alias("mean_seller_delay"),
        )
    )
    return _with_smoothed_delay(orders, "week", mean_days).join(
        seller_delays, "order_id"
    )


def _with_smoothed_delay(df: DataFrame, key: str, mean_days: float) -> DataFrame:
    """Add `delay`: the leave-one-out mean of `days_taken - mean_days` over a key's training rows, shrunk towards 0."""
    key_stats = df.groupBy(key).agg(
        F.sum("days_taken").alias("key_days"), F.count("days_taken").alias("key_rows")
    )
    other_days = F.expr("coalesce(key_days, 0) - coalesce(days_taken, 0)")
    other_count = F.expr("key_rows - int(days_taken IS NOT NULL)")
    delay = (other_days - other_count * mean_days) / (other_count + _PRIOR_ORDERS)
    return (
        spread_join(df, key_stats, key)
        .withColumn("delay", delay)
        .drop("key_days", "key_rows")
    )


def predict_review_score(sales: Sales, cutoff_date: date) -> DataFrame:
    """Predict each order's review score from its status, lateness and size. Include the actual score, if any."""
    lateness = F.max("delivery_days")
    features = {
        **{
            f"late_to_{days}": F.coalesce(_clip(lateness, 0, days), F.lit(0))
            for days in _LATENESS_KNOTS
        },
        "no_delivery": lateness.isNull(),
        "delivered": F.count_if(is_delivered()) > 0,
        "void": F.count_if(is_void()) > 0,
        "under_way": lateness.isNull()
        & F.expr("count_if(order_status = 'shipped') > 0"),
        "log_lines": _log1p_non_negative(F.sum("lines")),
        "log_price": _log1p_non_negative(F.sum("price")),
        "log_freight": _log1p_non_negative(F.sum("freight_value")),
    }
    order_cols = (
        "order_id",
        "order_status",
        "purchase_date",
        "delivery_days",
        "review_score",
    )
    orders = materialize(
        sales.totals(*order_cols, "price", "freight_value")
        .groupBy("order_id")
        .agg(
            (F.min("purchase_date") < cutoff_date).alias("trains"),
            F.expr(
                "max(review_score) FILTER (WHERE review_score >= 1 AND review_score <= 5) AS review_score"
            ),
            *(value.cast("double").alias(name) for name, value in features.items()),
        )
    )
    model = fit_ridge(
        orders.where("trains AND review_score IS NOT NULL"),
        list(features),
        "review_score",
        fallback=3.0,
    )
    prediction = F.round(_clip(model.value(), 1.0, 5.0), PREDICTION_DECIMALS)
    return orders.where("NOT trains").select(
        "order_id", "review_score", prediction.alias("predicted_score")
    )
