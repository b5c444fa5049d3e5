"""Pickup zones: k-means on trip origins, for all regions at once.

Initial centroids are fitted to a histogram of each region's origins, with wider bins farther from the mean. Lloyd's
algorithm then runs on the origins themselves, one scan per iteration, until every region converges. Origins are never
collected by region: each iteration joins the centroids to them and shuffles only partial aggregates per zone.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.functions.geo import is_valid_point
from tripstar.functions.labels import normalize_label
from tripstar.operators.relational import union_all
from tripstar.runtime import materialized, shuffle_partitions, temporary_folder

_BINS_PER_DEVIATION = 16

# Once unconverged regions hold less than this fraction of the origins, later iterations scan a copy pruned to them.
_MIN_PRUNE_FRACTION = 0.1


def origin_zones(
    trips: DataFrame, zones: int = 4, tolerance: float = 0.009, max_steps: int = 500
) -> DataFrame:
    """Return ``zones`` centroids per region, or one per distinct origin if fewer, with the trip count of each cluster.

    A region has converged once moving its centroids to their cluster means would reduce the total squared distance,
    in degrees, by no more than the fraction ``tolerance``.
    """
    origins = trips.filter(
        F.col("region").isNotNull() & is_valid_point("origin")
    ).select(
        normalize_label("region").alias("region"),
        F.col("origin_lat").alias("lat"),
        F.col("origin_lon").alias("lon"),
    )
    with temporary_folder(trips.sparkSession, "zones") as folder:
        return materialized(
            _iterate_until_converged(origins, zones, tolerance, max_steps, folder)
            .select("region", F.posexplode("zones").alias("position", "zone"))
            .select("region", (F.col("position") + 1).alias("zone_no"), "zone.*")
        )


def _iterate_until_converged(
    origins: DataFrame, zones: int, tolerance: float, max_steps: int, folder: str
) -> DataFrame:
    """Return each region's row from the iteration in which it converged. Iterations are materialized in ``folder``."""
    histogram = _build_histogram(origins, f"{folder}/spread")
    centroids = materialized(_init_centroids(histogram, zones), f"{folder}/start")
    converged = []
    for iteration in range(max_steps):
        result = materialized(
            _lloyd_step(origins, centroids, zones, tolerance),
            f"{folder}/step-{iteration}",
        )
        converged.append(result.filter("settled"))
        centroids = result.filter(~F.col("settled")).select("region", "centres")
        total_trips, unconverged_trips = result.agg(
            F.sum("trips"), F.sum(F.when(~F.col("settled"), F.col("trips")))
        ).first()
        if not unconverged_trips:
            return union_all(converged)
        if unconverged_trips < _MIN_PRUNE_FRACTION * total_trips:
            origins = materialized(
                origins.join(centroids, "region", "left_semi"),
                f"{folder}/origins-{iteration}",
            )
    raise RuntimeError(
        f"the zones of some regions had not settled after {max_steps} steps"
    )


def _build_histogram(origins: DataFrame, stats_path: str) -> DataFrame:
    """Bin each region's origins on a grid scaled to their standard deviation, and return the mean and count per bin.

    Bin width grows in proportion to distance from the mean, so a few hundred bins per axis cover the farthest origin.
    """
    region_stats = origins.groupBy("region").agg(
        F.avg("lat").alias("mean_lat"),
        F.avg("lon").alias("mean_lon"),
        F.sqrt(F.var_pop("lat") + F.var_pop("lon")).alias("deviation"),
    )

    def bin_index(axis: str) -> Column:
        standardized = F.coalesce(
            F.try_divide(F.col(axis) - F.col(f"mean_{axis}"), "deviation"), F.lit(0.0)
        )
        return (
            F.rint(F.asinh(standardized) * _BINS_PER_DEVIATION)
            .cast("int")
            .alias(f"{axis}_bin")
        )

    return (
        origins.join(materialized(region_stats, stats_path), "region")
        .groupBy("region", bin_index("lat"), bin_index("lon"))
        .agg(
            F.avg("lat").alias("lat"),
            F.avg("lon").alias("lon"),
            F.count("*").alias("trips"),
        )
    )


def _init_centroids(histogram: DataFrame, zones: int) -> DataFrame:
    """Run k-means on each region's bins and return sorted ``centres``. Points are represented as complex numbers."""

    def weighted_k_means(bins: pa.Table) -> pa.Table:
        order = np.lexsort((bins["lon_bin"].to_numpy(), bins["lat_bin"].to_numpy()))
        points = (bins["lat"].to_numpy() + 1j * bins["lon"].to_numpy())[order]
        weights = bins["trips"].to_numpy().astype(float)[order]
        centroids = points[[weights.argmax()]]
        while len(centroids) < min(zones, len(points)):
            costs = weights * np.abs(points[:, None] - centroids).min(axis=1) ** 2
            centroids = np.append(centroids, points[costs.argmax()])
        best_cost = np.inf
        while True:
            distances = np.abs(points[:, None] - centroids)
            assignments = distances.argmin(axis=1)
            cost = weights @ distances.min(axis=1) ** 2
            if cost >= best_cost:
                break
            nonempty_clusters = np.unique(assignments)
            member_weights = (nonempty_clusters[:, None] == assignments) * weights
            shifts = (
                member_weights
                @ (points - centroids[assignments])
                / member_weights.sum(axis=1)
            )
            centroids, best_cost = centroids[nonempty_clusters] + shifts, cost
        coordinates = [
            {"lat": centroid.real, "lon": centroid.imag}
            for centroid in np.sort(centroids)
        ]
        return pa.table({"region": bins["region"][:1], "centres": [coordinates]})

    schema = "region string, centres array<struct<lat: double, lon: double>>"
    by_region = histogram.repartition(
        shuffle_partitions(histogram.sparkSession), "region"
    ).groupBy("region")
    return by_region.applyInArrow(weighted_k_means, schema)


def _lloyd_step(
    origins: DataFrame, centroids: DataFrame, zones: int, tolerance: float
) -> DataFrame:
    """Run one iteration of Lloyd's algorithm from each region's sorted centroids.

    Return the current ``zones``, the convergence flag ``settled`` and the next ``centres`` per region. Empty clusters
    are dropped. If a region has too few centroids, the origin farthest from its nearest centroid becomes a new one.
    """
    lat, lon = F.col("lat"), F.col("lon")

    def squared_distance(centroid: Column) -> Column:
        return (lat - centroid["lat"]) * (lat - centroid["lat"]) + (
            lon - centroid["lon"]
        ) * (lon - centroid["lon"])

    distances = {
        f"distance_{index}": squared_distance(F.get("centres", index))
        for index in range(zones)
    }
    min_distance = F.least(*distances, F.lit(None))
    nearest_index = F.coalesce(
        *(
            F.when(F.col(name) == F.col("cost"), index)
            for index, name in enumerate(distances)
        )
    )
    per_zone = (
        origins.join(centroids, "region")
        .withColumns(distances)
        .withColumn("cost", min_distance)
        .withColumn("centre", F.get("centres", nearest_index))
        .groupBy(
            "region",
            F.col("centre.lat").alias("center_lat"),
            F.col("centre.lon").alias("center_lon"),
        )
        .agg(
            F.count("*").alias("trips"),
            F.avg(lat - F.col("centre.lat")).alias("lat_shift"),
            F.avg(lon - F.col("centre.lon")).alias("lon_shift"),
            F.sum("cost").alias("cost"),
            F.max("cost").alias("far_cost"),
            F.max_by(lat, "cost").alias("far_lat"),
            F.max_by(lon, "cost").alias("far_lon"),
        )
    )

    def make_point(lat: Column, lon: Column) -> Column:
        return F.struct(lat.alias("lat"), lon.alias("lon"))

    cluster_mean = make_point(
        F.col("center_lat") + F.col("lat_shift"),
        F.col("center_lon") + F.col("lon_shift"),
    )
    per_region = per_zone.groupBy("region").agg(
        F.sort_array(
            F.collect_list(F.struct("center_lat", "center_lon", "trips"))
        ).alias("zones"),
        F.collect_list(cluster_mean).alias("means"),
        F.max_by(make_point(F.col("far_lat"), F.col("far_lon")), "far_cost").alias(
            "farthest"
        ),
        F.sum("trips").alias("trips"),
        F.sum("cost").alias("cost"),
        F.sum(
            F.col("trips") * (F.col("lat_shift") ** 2 + F.col("lon_shift") ** 2)
        ).alias("gain"),
    )
    needs_centroid = (F.size("zones") < zones) & (F.col("cost") > 0)
    next_centroids = F.when(
        needs_centroid, F.array_append("means", F.col("farthest"))
    ).otherwise(F.col("means"))
    has_converged = ~needs_centroid & (
        F.col("gain") <= tolerance * F.col("cost") + 1e-12
    )
    return per_region.select(
        "region",
        "trips",
        "zones",
        has_converged.alias("settled"),
        F.sort_array(next_centroids).alias("centres"),
    )
