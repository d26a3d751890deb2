"""Delivery hub placement using weighted k-means on customer locations."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starmart.plans.members import get_valid_zip_centroids
from starmart.sources.literals import create_literal_df
from starmart.sources.scratch import materialize

HUB_COLUMNS = {
    "hub_no": "int",
    "latitude": "double",
    "longitude": "double",
    "sites": "bigint",
    "customers": "bigint",
}

Position = tuple[float, float]


def place_hubs(
    customers: DataFrame,
    geolocation: DataFrame,
    num_hubs: int = 8,
    max_iterations: int = 20,
) -> DataFrame:
    """Place hubs by clustering sites: the zip prefixes of current customers, weighted by customer count.

    Hubs are initialized at the highest-weight sites. Each iteration assigns every site to its nearest hub, by
    Euclidean distance in degrees, and moves each hub to the weighted mean of its sites. Hubs with no sites don't move.
    """
    per_zip = (
        customers.where("is_current")
        .groupBy(F.col("customer_zip_code").alias("zip_code"))
        .count()
    )
    sites = materialize(
        per_zip.join(
            get_valid_zip_centroids(geolocation), "zip_code"
        ).withColumnRenamed("count", "weight")
    )
    seed_sites = (
        sites.orderBy(F.desc("weight"), F.col("zip_code").cast("bigint"))
        .limit(num_hubs)
        .collect()
    )
    centroids = [(site.latitude, site.longitude) for site in seed_sites]

    stats: dict[int, Row] = {}
    for _ in range(max_iterations if centroids else 0):
        stats = _assign_sites(sites, centroids)
        updated = [
            (stats[n].latitude, stats[n].longitude) if n in stats else pos
            for n, pos in enumerate(centroids, 1)
        ]
        if updated == centroids:
            break
        centroids = updated
    rows = [
        stats.get(hub_no, (hub_no, *pos, 0, 0))
        for hub_no, pos in enumerate(centroids, 1)
    ]
    return create_literal_df(sites.sparkSession, rows, HUB_COLUMNS)


def _assign_sites(sites: DataFrame, centroids: Sequence[Position]) -> dict[int, Row]:
    """Assign each site to its nearest hub and return a `HUB_COLUMNS` summary row per non-empty cluster."""
    assigned_df = sites.withColumn("hub_no", _nearest_hub(centroids))
    summary_df = assigned_df.groupBy("hub_no").agg(
        F.expr("sum(latitude * weight) / sum(weight) AS latitude"),
        F.expr("sum(longitude * weight) / sum(weight) AS longitude"),
        F.expr("count(*) AS sites"),
        F.expr("sum(weight) AS customers"),
    )
    return {row.hub_no: row for row in summary_df.collect()}


def _nearest_hub(centroids: Sequence[Position]) -> Column:
    """Return the nearest hub's number. Centroids are a single literal, so iterations reuse the generated code."""
    hubs = f"from_json('{json.dumps(centroids)}', 'array<array<double>>')"
    distance = "pow(latitude - hub[0], 2) + pow(longitude - hub[1], 2)"
    return F.expr(
        f"array_min(transform({hubs}, (hub, place) -> struct({distance}, place + 1 AS number))).number"
    )
