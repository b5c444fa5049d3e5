"""Reproduces the legacy load logic so that a legacy warehouse can be reconciled with this one during a migration.

The legacy dimension merge is case-sensitive, although keys and lookups are case-insensitive, and nulls never match.
Each additional spelling of a label therefore fans out the lookup and counts its trips again.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.labels import surrogate_key
from tripstar.operators.facts import aggregate_hourly_counts
from tripstar.operators.relational import union_all
from tripstar.operators.reports import CHEAP_MOBILE, tag_source
from tripstar.schemas import FACT_GRAIN, DIMENSIONS, REGIONS, SOURCES, Dimension


def merge_dimension(
    existing: DataFrame, trips: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the existing rows plus one row per new spelling and an all-null row per batch with a null label."""
    label = F.col(dimension.label)
    incoming = trips.select(
        label, F.when(label.isNull(), F.col("batch_id")).alias("null_in_batch")
    ).distinct()
    inserts = incoming.join(existing, dimension.label, "left_anti")
    return existing.unionByName(
        inserts.select(surrogate_key(label).alias(dimension.key), label)
    )


def merge_dimensions(
    trips: DataFrame, regions: DataFrame, sources: DataFrame
) -> DataFrame:
    """Merge the trips' labels into both dimensions and union the results."""
    return union_all(
        merge_dimension(existing, trips, dimension).select(
            F.lit(dimension.label).alias("dimension"),
            F.col(dimension.key).alias("member_key"),
            F.col(dimension.label).alias("label"),
        )
        for dimension, existing in ((REGIONS, regions), (SOURCES, sources))
    )


def build_fact(trips: DataFrame) -> DataFrame:
    """Build the legacy fact table as if the batches were loaded in order into an empty star schema.

    A trip is counted once per pair of region and source spellings known when its batch is loaded; ``true_trips`` holds
    the correct count. The fan-out is computed by multiplication, without generating the pairs. Rows with a null grain
    column are not merged across batches.
    """
    fact = aggregate_hourly_counts(trips, "batch_id").withColumn(
        "true_trips", F.col("count_trips")
    )
    for dimension in DIMENSIONS:
        fact = (
            fact.join(
                _count_cumulative_spellings(trips, dimension),
                ["batch_id", dimension.key],
                "left",
            )
            .withColumn(
                "count_trips", F.col("count_trips") * F.coalesce("spellings", F.lit(1))
            )
            .drop("spellings")
        )
    has_null_key = (
        F.col("cdregion").isNull()
        | F.col("cddatasource").isNull()
        | F.col("datetime").isNull()
    )
    return (
        fact.groupBy(
            *FACT_GRAIN, F.when(has_null_key, F.col("batch_id")).alias("own_batch")
        )
        .agg(
            F.sum("count_trips").alias("count_trips"),
            F.sum("true_trips").alias("true_trips"),
        )
        .drop("own_batch")
    )


def _count_cumulative_spellings(trips: DataFrame, dimension: Dimension) -> DataFrame:
    """For each batch and key, count the distinct ``spellings`` seen up to and including that batch."""
    label = F.col(dimension.label)
    is_first = F.row_number().over(Window.partitionBy(label).orderBy("batch_id")) == 1
    cumulative_window = Window.partitionBy(dimension.key).orderBy("batch_id")
    return (
        trips.filter(label.isNotNull())
        .select("batch_id", label)
        .distinct()
        .withColumn("is_first", is_first)
        .groupBy("batch_id", surrogate_key(label).alias(dimension.key))
        .agg(F.count_if("is_first").alias("spellings"))
        .withColumn("spellings", F.sum("spellings").over(cumulative_window))
    )


def regions_for_source(
    fact: DataFrame, regions: DataFrame, sources: DataFrame, name: str = CHEAP_MOBILE
) -> DataFrame:
    """Return every stored spelling of every region in the fact table.

    The legacy report puts the source predicate in an outer join condition, so it tags rows without filtering any out.
    """
    region_keys = tag_source(fact, sources, name).select("cdregion").distinct()
    return region_keys.join(regions, "cdregion", "left").select("region").distinct()
