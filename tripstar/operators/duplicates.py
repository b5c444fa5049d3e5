"""Detect duplicate trips and duplicate batches.

Trips have no ID, so duplicates are identified by null-safe equality on every column except ``batch_id``. They are
always aggregated first, so any number of copies is combined map-side before the shuffle.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.operators.relational import join_null_safe
from tripstar.runtime import materialized, create_small_df
from tripstar.schemas import TEXT, TRIP_SCHEMA, make_schema

# The timestamp comes first because it is highly selective, which makes sorting by these columns cheap.
DEDUP_COLUMNS = (
    "datetime",
    *(name for name in TRIP_SCHEMA.names if name != "datetime"),
)

_DUPLICATE_BATCH_SCHEMA = make_schema(batch_id=TEXT, same_as=TEXT)


def count_copies(trips: DataFrame) -> DataFrame:
    """Count the ``copies`` of each distinct trip within each batch."""
    return trips.groupBy("batch_id", *DEDUP_COLUMNS).agg(F.count("*").alias("copies"))


def deduplicate_trips(trips: DataFrame, existing_trips: DataFrame) -> DataFrame:
    """Return the distinct trips that are not in ``existing_trips``."""
    return (
        trips.select(*DEDUP_COLUMNS, F.lit(False).alias("seen"))
        .unionByName(existing_trips.select(*DEDUP_COLUMNS, F.lit(True).alias("seen")))
        .groupBy(*DEDUP_COLUMNS)
        .agg(F.max("seen").alias("seen"))
        .filter(~F.col("seen"))
        .select(*TRIP_SCHEMA.names)
    )


def find_duplicate_batches(
    trips: DataFrame, trip_hash: Column | None = None
) -> dict[str, str]:
    """Map each duplicate batch to the earliest batch with the same multiset of trips.

    A single scan computes a checksum of ``trip_hash`` per batch. Only batches with matching checksums are compared row
    by row, each against the first in its group. The result is exact for any hash and needs no all-pairs comparison.
    """
    trip_hash = F.xxhash64(*DEDUP_COLUMNS) if trip_hash is None else trip_hash
    truncated_hash = F.shiftright(
        trip_hash, 44
    )  # Truncate so the sum does not overflow on large batches.
    checksums = trips.groupBy("batch_id").agg(
        F.count("*"), F.sum(truncated_hash), F.bit_xor(trip_hash)
    )
    batches_by_checksum = defaultdict(list)
    for batch_id, *checksum in sorted(checksums.collect()):
        batches_by_checksum[tuple(checksum)].append(batch_id)

    duplicates, groups = {}, list(batches_by_checksum.values())
    while candidates := {
        batch_id: group[0] for group in groups for batch_id in group[1:]
    }:
        false_positives = _find_false_positives(trips, candidates)
        duplicates |= {
            batch_id: first
            for batch_id, first in candidates.items()
            if batch_id not in false_positives
        }
        groups = [
            [batch_id for batch_id in group if batch_id in false_positives]
            for group in groups
        ]
    return duplicates


def _find_false_positives(trips: DataFrame, candidates: dict[str, str]) -> set[str]:
    """Return the candidate batches that differ from their presumed originals. Assumes equal row counts per pair."""
    candidate_counts = count_copies(
        trips.filter(F.col("batch_id").isin(list(candidates)))
    )
    original_counts = count_copies(
        trips.filter(F.col("batch_id").isin(set(candidates.values())))
    )
    unmatched = join_null_safe(
        candidate_counts.join(
            create_small_df(
                trips.sparkSession, candidates.items(), _DUPLICATE_BATCH_SCHEMA
            ),
            "batch_id",
        ),
        original_counts.withColumnRenamed("batch_id", "same_as"),
        [*DEDUP_COLUMNS, "same_as", "copies"],
        "left_anti",
    )
    return {row.batch_id for row in unmatched.select("batch_id").distinct().collect()}


def batch_overlaps(trips: DataFrame) -> DataFrame:
    """Count each batch's previously delivered ``trips``, grouped by the ``first_batch`` that contained them."""
    trip_window = Window.partitionBy(
        *DEDUP_COLUMNS
    )  # At most one row per batch for each trip.
    return (
        count_copies(_find_cross_batch_candidates(trips))
        .withColumn("first_batch", F.min("batch_id").over(trip_window))
        .filter(F.col("batch_id") != F.col("first_batch"))
        .groupBy("batch_id", "first_batch")
        .agg(F.sum("copies").alias("trips"))
    )


def resubmitted_batches(trips: DataFrame) -> DataFrame:
    """Return each batch's trip count, its overlap with earlier batches and the batch it fully duplicates, if any."""
    overlaps = (
        batch_overlaps(trips)
        .groupBy("batch_id")
        .agg(F.sum("trips").alias("seen_before"))
    )
    duplicates = create_small_df(
        trips.sparkSession,
        find_duplicate_batches(trips).items(),
        _DUPLICATE_BATCH_SCHEMA,
    )
    batch_sizes = trips.groupBy("batch_id").agg(F.count("*").alias("trips"))
    return (
        batch_sizes.join(overlaps, "batch_id", "left")
        .join(duplicates, "batch_id", "left")
        .fillna(0, "seen_before")
    )


def _find_cross_batch_candidates(trips: DataFrame) -> DataFrame:
    """Return the trips whose hash occurs in multiple batches. This prefilter shuffles hashes rather than full rows."""
    hashed = trips.withColumn("trip_hash", F.xxhash64(*DEDUP_COLUMNS))
    batches = materialized(
        trips.select("batch_id")
        .distinct()
        .withColumn("batch_no", F.monotonically_increasing_id())
    )
    shared_hashes = (
        hashed.join(batches, "batch_id")
        .groupBy("trip_hash")
        .agg((F.min("batch_no") < F.max("batch_no")).alias("is_shared"))
        .filter("is_shared")
    )
    return hashed.join(
        materialized(shared_hashes.select("trip_hash")), "trip_hash", "left_semi"
    ).drop("trip_hash")
