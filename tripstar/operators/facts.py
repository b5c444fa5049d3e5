"""Aggregate and merge trip counts per cell (region, data source and hour). Null is a valid value in each key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.labels import normalize_label, surrogate_key
from tripstar.functions.times import day_of, hour_bucket, week_start
from tripstar.operators.relational import union_all
from tripstar.schemas import FACT_GRAIN, DIMENSIONS


def preaggregate_trips(trips: DataFrame) -> DataFrame:
    """Count ``trips`` by batch, raw labels and hour, which is enough to build the dimension and fact tables."""
    labels = [dimension.label for dimension in DIMENSIONS]
    hour = hour_bucket("datetime").alias("datetime")
    return trips.groupBy("batch_id", *labels, hour).agg(F.count("*").alias("trips"))


def summarize_labels_and_days(trips: DataFrame) -> DataFrame:
    """Summarize the distinct raw labels and days in each batch.

    Each batch gets one row per distinct value of each label and one per day, with the earliest matching trip time.
    Label columns outside a row's grouping set are null.
    """
    labels = [dimension.label for dimension in DIMENSIONS]
    return (
        trips.withColumn("day", day_of("datetime"))
        .groupingSets(
            [["batch_id", name] for name in (*labels, "day")],
            "batch_id",
            *labels,
            "day"
        )
        .agg(F.min("datetime").alias("datetime"))
        .drop("day")
    )


def aggregate_hourly_counts(
    trips: DataFrame, *also_by: str, weight: str | None = None
) -> DataFrame:
    """Compute ``count_trips`` by cell and any ``also_by`` columns, counting rows or summing ``weight`` if given.

    Groups by the short normalized labels, so the 64-character surrogate keys are computed only once per cell.
    """
    normalized_labels = [
        normalize_label(dimension.label).alias(dimension.label)
        for dimension in DIMENSIONS
    ]
    keys = [
        surrogate_key(dimension.label).alias(dimension.key) for dimension in DIMENSIONS
    ]
    return (
        trips.groupBy(
            *also_by, *normalized_labels, hour_bucket("datetime").alias("datetime")
        )
        .agg((F.sum(weight) if weight else F.count("*")).alias("count_trips"))
        .select(*also_by, *keys, "datetime", "count_trips")
    )


def merge_cells(fact: DataFrame, *also_by: str) -> DataFrame:
    """Sum counts by cell and any ``also_by`` columns, recording the input row count in ``merged_rows``."""
    grouped = fact.groupBy(*FACT_GRAIN, *also_by)
    return grouped.agg(
        F.sum("count_trips").alias("count_trips"), F.count("*").alias("merged_rows")
    )


def add_counts(fact: DataFrame, counts: DataFrame, *also_by: str) -> DataFrame:
    """Upsert counts into the fact table, incrementing existing cells and inserting new ones."""
    return merge_cells(fact.unionByName(counts), *also_by).drop("merged_rows")


def subtract_counts(fact: DataFrame, counts: DataFrame) -> DataFrame:
    """Subtract previously added counts from the fact table, dropping cells that are reduced to zero.

    Raises on evaluation if the subtraction would make a count negative.
    """
    count = F.col("count_trips")
    is_unchanged = F.col("reduced").isNull()
    negated_counts = counts.withColumns({"count_trips": -count, "reduced": F.lit(True)})
    underflow_error = F.raise_error(
        F.concat_ws(
            " ", F.lit("the count would fall below zero in the cell"), *FACT_GRAIN
        )
    )
    return (
        union_all([fact, negated_counts])
        .groupBy(*FACT_GRAIN)
        .agg(F.sum(count).alias("count_trips"), F.max("reduced").alias("reduced"))
        .filter(
            F.when(is_unchanged | (count > 0), True)
            .when(count == 0, False)
            .otherwise(underflow_error)
        )
        .drop("reduced")
    )


def join_stored_and_raw_counts(trips: DataFrame, fact: DataFrame) -> DataFrame:
    """Return ``stored_trips`` and ``raw_trips`` for every cell in either input, filling missing counts with 0."""
    inputs = {"stored_trips": fact, "raw_trips": aggregate_hourly_counts(trips)}
    counts = union_all(
        df.select(*FACT_GRAIN, F.col("count_trips").alias(name))
        for name, df in inputs.items()
    )
    return counts.groupBy(*FACT_GRAIN).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in inputs)
    )


def aggregate_weekly_totals(cells: DataFrame) -> DataFrame:
    """Compute trip count, cell count and average trips per cell by region key and week. Expects one row per cell."""
    return (
        cells.groupBy("cdregion", week_start("datetime").alias("week_start_date"))
        .agg(F.sum("count_trips").alias("trips"), F.count("*").alias("cells"))
        .withColumn("weekly_avg_trips", F.col("trips") / F.col("cells"))
    )


def count_merge_changes(trips: DataFrame, fact: DataFrame) -> DataFrame:
    """Count the inserts and updates each batch would make if loaded in order, and the resulting fact table size.

    The loads are not replayed: a cell counts as an insert in its first batch and as an update in later ones. The
    existing fact table is treated as a batch with a null ID, which sorts first.
    """
    stored_counts = merge_cells(fact).drop("merged_rows")
    cell_window = Window.partitionBy("datetime", "cdregion", "cddatasource").orderBy(
        "batch_id"
    )
    batch_changes = (
        union_all([aggregate_hourly_counts(trips, "batch_id"), stored_counts])
        .withColumn("inserts", F.row_number().over(cell_window) == 1)
        .groupBy("batch_id")
        .agg(
            F.sum("count_trips").alias("trips"),
            F.count_if("inserts").alias("inserted_cells"),
            F.count_if(~F.col("inserts")).alias("updated_cells"),
        )
    )
    running_window = Window.orderBy(
        "batch_id"
    )  # Unpartitioned, but there is only one row per batch.
    totals = {
        "cells_after": F.sum("inserted_cells").over(running_window),
        "trips_after": F.sum("trips").over(running_window),
    }
    return batch_changes.withColumns(totals).filter(F.col("batch_id").isNotNull())
