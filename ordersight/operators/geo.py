"""Zip-prefix centroids and customer-to-seller distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.features import haversine_km
from ordersight.operators.sizing import broadcast_if_small


def zip_centroids(geo: DataFrame) -> DataFrame:
    """Mean latitude and longitude and point count per zip prefix (partial aggregation)."""
    return geo.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"), F.count("*").alias("points")
    )


COORDINATES = ["_c_lat", "_c_lng", "_s_lat", "_s_lng"]


def _with_coordinates(rows: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the centroids of the customer's and the seller's zip prefix.

    The centroid table is computed once and joined twice (Spark reuses the exchange).
    """
    cents = broadcast_if_small(centroids.select("zip_code_prefix", "lat", "lng"))
    cust = cents.select(
        F.col("zip_code_prefix").alias("customer_zip_code_prefix"),
        F.col("lat").alias("_c_lat"),
        F.col("lng").alias("_c_lng"),
    )
    sell = cents.select(
        F.col("zip_code_prefix").alias("seller_zip_code_prefix"),
        F.col("lat").alias("_s_lat"),
        F.col("lng").alias("_s_lng"),
    )
    return rows.join(cust, "customer_zip_code_prefix", "left").join(sell, "seller_zip_code_prefix", "left")


def coordinate_means(rows: DataFrame, centroids: DataFrame) -> dict[str, float | None]:
    """Mean of each coordinate over the rows that have it, to stand in for missing ones."""
    return _with_coordinates(rows, centroids).agg(*[F.avg(c).alias(c) for c in COORDINATES]).first().asDict()


def geo_distance(rows: DataFrame, geo: DataFrame) -> DataFrame:
    """:func:`distance_between` zip centroids of the points in ``geo``; a missing coordinate takes its mean over ``rows``."""
    centroids = zip_centroids(geo)
    return distance_between(rows, centroids, coordinate_means(rows, centroids))


def distance_between(rows: DataFrame, centroids: DataFrame, fill_means: dict[str, float | None]) -> DataFrame:
    """Add ``distance_km`` between the customer's and the seller's zip centroid.

    A missing coordinate takes its value in ``fill_means``.
    """
    joined = _with_coordinates(rows, centroids)
    filled = [F.coalesce(F.col(c), F.lit(fill_means.get(c))).alias(c) for c in COORDINATES]
    out = joined.select(*rows.columns, *filled)
    dist = haversine_km(F.col("_c_lat"), F.col("_c_lng"), F.col("_s_lat"), F.col("_s_lng"))
    return out.withColumn("distance_km", dist).drop(*COORDINATES)
