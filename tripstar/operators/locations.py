"""Destination and route reports. Coordinates exist only in the raw layer. Region labels are normalized to lowercase."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.geo import (
    has_route,
    is_valid_point,
    route_columns,
    route_id,
    square_columns,
    square_id,
    trip_km,
)
from tripstar.functions.labels import normalize_label


def top_locations(trips: DataFrame, count: int = 10) -> DataFrame:
    """Return each region's top ``count`` destination squares by trip count, breaking ties by ascending y, then x.

    Spark applies the limit on ``place`` within each task before the shuffle, so no task receives a whole region.
    """
    rank_window = Window.partitionBy("region").orderBy(F.desc("trips"), "square")
    return (
        trips.filter(is_valid_point("destination"))
        .groupBy(
            normalize_label("region").alias("region"),
            square_id("destination").alias("square"),
        )
        .agg(F.count("*").alias("trips"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= count)
        .select("region", "place", *square_columns(F.col("square"), "square"), "trips")
    )


def route_flows(trips: DataFrame) -> DataFrame:
    """Return trip count, mean distance and earliest peak hour per region, origin square and destination square."""
    hourly_totals = (
        trips.filter(has_route())
        .groupBy(
            normalize_label("region").alias("region"),
            route_id().alias("route"),
            F.hour("datetime").alias("hour"),
        )
        .agg(F.count("*").alias("trips"), F.sum(trip_km()).alias("km"))
    )
    return (
        hourly_totals.groupBy("region", "route")
        .agg(
            F.sum("trips").alias("trips"),
            (F.sum("km") / F.sum("trips")).alias("mean_km"),
            F.max_by("hour", F.col("trips") * 24 - F.col("hour")).alias("peak_hour"),
        )
        .select(
            "region", *route_columns(F.col("route")), "trips", "mean_km", "peak_hour"
        )
    )
