"""Order status predicates and delivery delay buckets. Status comparisons are case- and whitespace-sensitive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses that generate no revenue.
VOID_STATUSES = ("canceled", "unavailable")

# Maps each bucket label to its inclusive upper bound, in days after the estimated delivery date.
DELIVERY_BUCKETS = {"Early": 0, "On Time": 3, "Slightly Late": 7}
LAST_DELIVERY_BUCKET = "Late (7+ days)"


def is_delivered() -> Column:
    return F.col("order_status") == "delivered"


def is_canceled() -> Column:
    return F.col("order_status") == "canceled"


def is_void() -> Column:
    return F.col("order_status").isin(*VOID_STATUSES)


def is_revenue_status() -> Column:
    """Return true for any non-null status outside `VOID_STATUSES`. As a filter, this also drops null statuses."""
    return ~is_void()


def delivery_bucket(delay_col: str) -> Column:
    """Return the bucket label for a delivery delay in days, or null if the delay is null."""
    delay_days = F.col(delay_col)
    bucket_exprs = [
        F.when(delay_days <= max_days, label)
        for label, max_days in DELIVERY_BUCKETS.items()
    ]
    return F.coalesce(
        *bucket_exprs, F.when(delay_days.isNotNull(), LAST_DELIVERY_BUCKET)
    )
