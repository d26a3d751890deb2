"""Linear regression of freight charges on weight, distance and price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.models.linear import fit_least_squares
from starmart.plans.sales import Sales, with_distance
from starmart.sources.scratch import materialize

FEATURES = ("weight_kg", "distance_km", "price")


def fit_freight(sales: Sales, geolocation: DataFrame) -> DataFrame:
    """Return one row per term of the least-squares fit. Coefficients and RMSE are null without a unique solution."""
    facts = sales(
        "seller_zip_code",
        "customer_zip_code",
        "product_weight_g",
        "price",
        "freight_value",
    )
    training_df = materialize(
        with_distance(facts, geolocation)
        .selectExpr(
            "double(product_weight_g) / 1000 AS weight_kg",
            "distance_km",
            "double(price) AS price",
            "double(freight_value) AS freight",
        )
        .dropna()
    )
    model = fit_least_squares(training_df, FEATURES, "freight")
    coefficients = (
        {"intercept": model.intercept, **model.slopes}
        if model
        else dict.fromkeys(("intercept", *FEATURES))
    )
    rmse = (
        F.sqrt(F.avg((F.col("freight") - model.value()) ** 2))
        if model
        else F.lit(None).cast("double")
    )
    terms = (
        F.struct(
            F.lit(term).alias("term"), F.lit(value).cast("double").alias("coefficient")
        )
        for term, value in coefficients.items()
    )
    return training_df.agg(
        F.count("*").alias("training_rows"), rmse.alias("rmse")
    ).select(F.inline(F.array(*terms)), "*")
