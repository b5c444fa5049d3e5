"""Detect and correct fact table counts that are missing, double-counted or split across label variants."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.labels import spelling_family
from tripstar.operators.dimensions import deduplicate_dimension
from tripstar.operators.facts import (
    aggregate_hourly_counts,
    merge_cells,
    join_stored_and_raw_counts,
)
from tripstar.operators.relational import aggregate_for_skew_join, union_all
from tripstar.schemas import FACT_GRAIN, Dimension

LOST, DOUBLED = "lost", "doubled"


def reconcile_counts(trips: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the cells whose fact and raw trip counts differ, with the mismatch type in ``finding``."""
    stored_count = F.col("stored_trips")
    raw_count = F.col("raw_trips")
    finding = (
        F.when(raw_count == 0, "no_raw")
        .when(stored_count == 0, LOST)
        .when(stored_count < raw_count, "short")
        .when(stored_count == 2 * raw_count, DOUBLED)
        .otherwise("excess")
    )
    mismatches = join_stored_and_raw_counts(trips, fact).filter(
        stored_count != raw_count
    )
    return mismatches.withColumns(
        {"difference": stored_count - raw_count, "finding": finding}
    )


def miscounted_batches(trips: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the batches that were lost or double-counted, classified in ``verdict``.

    A batch is flagged when most of its cells are under- or overcounted by exactly its own trip count.
    """
    trip_count = F.col("count_trips")
    count_diff = F.col("gap")
    stored_counts = merge_cells(fact).select(*FACT_GRAIN, trip_count.alias("stored"))
    cell_window = Window.partitionBy(
        "datetime", "cdregion", "cddatasource"
    )  # At most one row per batch in each cell.
    verdict = F.when(2 * F.count_if(count_diff == trip_count) > F.count("*"), DOUBLED)
    return (
        union_all([aggregate_hourly_counts(trips, "batch_id"), stored_counts])
        .withColumn("gap", F.sum(F.coalesce("stored", -trip_count)).over(cell_window))
        .groupBy("batch_id")
        .agg(
            verdict.when(
                2 * F.count_if(count_diff == -trip_count) > F.count("*"), LOST
            ).alias("verdict")
        )
        .dropna()
    )


def compute_cell_corrections(
    lost_trips: DataFrame, doubled_trips: DataFrame, fact: DataFrame
) -> DataFrame:
    """Return each affected cell's count before and after correction, clamping the corrected count at 0."""
    inputs = {
        "count_before": fact,
        "added_trips": aggregate_hourly_counts(lost_trips),
        "removed_trips": aggregate_hourly_counts(doubled_trips),
    }
    count_before, added, removed = map(F.col, inputs)
    return (
        union_all(
            df.select(*FACT_GRAIN, F.col("count_trips").alias(name))
            for name, df in inputs.items()
        )
        .groupBy(*FACT_GRAIN)
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in inputs))
        .filter(added + removed > 0)
        .withColumn("count_after", F.greatest(count_before + added - removed, F.lit(0)))
    )


def build_variant_key_mapping(
    dim_df: DataFrame, fact: DataFrame, dimension: Dimension
) -> DataFrame:
    """Map each label variant's ``old_key`` to its canonical ``new_key``.

    Variants differ only in surrounding spaces or Unicode composition. The canonical key is the one with the most
    trips, with ties broken by the smallest key.
    """
    key = dimension.key
    trip_counts = fact.groupBy(key).agg(F.sum("count_trips").alias("trips"))
    labelled = deduplicate_dimension(dim_df, dimension).dropna()
    members = labelled.withColumn("family", spelling_family(dimension.label)).join(
        trip_counts, key, "left"
    )
    canonical_key = F.min_by(key, F.struct(-F.zeroifnull("trips"), key)).alias(
        "new_key"
    )
    return (
        members.join(
            aggregate_for_skew_join(members, ["family"], canonical_key), "family"
        )
        .select(
            F.lit(dimension.table).alias("dimension"),
            F.col(key).alias("old_key"),
            "new_key",
        )
        .filter(F.col("old_key") != F.col("new_key"))
    )


def remap_fact_keys(
    fact: DataFrame, key_mappings: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Apply the mappings from ``build_variant_key_mapping`` and re-aggregate to one row per cell.

    ``moved_trips`` counts the trips reassigned from other cells.
    """
    remapped = fact.withColumn("moved", F.lit(False))
    for dimension, mapping in key_mappings.items():
        remapped = (
            remapped.join(
                mapping.select(F.col("old_key").alias(dimension.key), "new_key"),
                dimension.key,
                "left",
            )
            .withColumn("moved", F.col("moved") | F.col("new_key").isNotNull())
            .withColumn(dimension.key, F.coalesce("new_key", dimension.key))
            .drop("new_key")
        )
    moved_trips = F.when(F.col("moved"), F.col("count_trips")).otherwise(0)
    return remapped.groupBy(*FACT_GRAIN).agg(
        F.sum("count_trips").alias("count_trips"),
        F.sum(moved_trips).alias("moved_trips"),
    )
