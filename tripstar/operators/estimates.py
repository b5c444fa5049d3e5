"""Approximate aggregations over the raw layer, with small per-group state regardless of input size."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.functions.geo import has_route, route_columns, route_id
from tripstar.functions.labels import normalize_label
from tripstar.functions.times import seconds_between, week_start
from tripstar.operators.trips import with_upload_time
from tripstar.runtime import materialized

LATENESS_PERCENTILES = (50, 90, 99)

# One million trips at Spark's default Arrow batch size.
_BATCHES_PER_CHUNK = 100
# Sentinel route ID for the total trip count. It never collides with a real route.
_ALL_ROUTES = -1


def lateness_percentiles(trips: DataFrame, sketch_size: int = 2000) -> DataFrame:
    """Estimate percentiles of the trip-to-upload delay, in seconds, for each data source.

    Uses a KLL sketch (Karnin, Lang and Liberty, 2016), which is exact up to ``sketch_size`` trips. Beyond that, the
    rank error is within about 0.15% at the default size.
    """
    quantiles = F.lit([percent / 100 for percent in LATENESS_PERCENTILES])
    delay = seconds_between("datetime", "uploaded")
    return (
        with_upload_time(trips.filter(F.col("datetime").isNotNull()))
        .groupBy(normalize_label("datasource").alias("datasource"))
        .agg(
            F.count("*").alias("trips"),
            F.kll_sketch_agg_double(delay, sketch_size).alias("sketch"),
        )
        .withColumn("at", F.kll_sketch_get_quantile_double("sketch", quantiles))
        .select(
            "datasource",
            "trips",
            *(
                F.col("at")[index].alias(f"p{percent}_seconds")
                for index, percent in enumerate(LATENESS_PERCENTILES)
            ),
        )
    )


def distinct_routes(trips: DataFrame, log2_registers: int = 13) -> DataFrame:
    """Count trips and estimate distinct routes with HyperLogLog for each region and week.

    The default sketch is nearly exact up to several hundred routes and has a standard error of about 1% beyond that.
    """
    sketch = F.hll_sketch_agg(route_id(), log2_registers)
    return (
        trips.filter(has_route() & F.col("datetime").isNotNull())
        .groupBy(
            normalize_label("region").alias("region"),
            week_start("datetime").alias("week_start_date"),
        )
        .agg(F.count("*").alias("trips"), F.hll_sketch_estimate(sketch).alias("routes"))
    )


def busiest_routes(trips: DataFrame, one_in: int = 5000) -> DataFrame:
    """Return every route with at least ``total_trips / one_in`` trips, and possibly some just below that threshold.

    Uses lossy counting (Manku and Motwani, 2002): routes are counted in chunks, and a chunk's infrequent routes are
    pruned before the shuffle. ``trips`` may undercount by up to a quarter of the threshold; ``total_trips`` is exact.
    """

    def count_frequent_routes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := [
            batch["route"].to_numpy() for batch in islice(batches, _BATCHES_PER_CHUNK)
        ]:
            routes, counts = np.unique(np.concatenate(chunk), return_counts=True)
            routes = np.append(routes, _ALL_ROUTES)
            counts = np.append(counts, counts.sum())
            cutoffs = np.full_like(counts, counts[-1] // (4 * one_in))
            yield pa.record_batch(
                {"route": routes, "trips": counts, "floor": cutoffs}
            ).filter(counts > cutoffs)

    route_counts = materialized(
        trips.filter(has_route())
        .select(route_id().alias("route"))
        .mapInArrow(count_frequent_routes, "route bigint, trips bigint, floor bigint")
        .groupBy("route")
        .agg(F.sum("trips").alias("trips"), F.sum("floor").alias("floors"))
    )
    is_total = F.col("route") == _ALL_ROUTES
    total, cutoff_sum = route_counts.filter(is_total).select(
        "trips", "floors"
    ).first() or (0, 0)
    upper_bound = (
        F.col("trips") + cutoff_sum - F.col("floors")
    )  # A pruned count is at most its chunk's cutoff.
    return route_counts.filter(~is_total & (upper_bound * one_in >= total)).select(
        *route_columns(F.col("route")),
        "trips",
        F.lit(total).cast("long").alias("total_trips"),
    )
