"""Build, merge and look up the region and data source dimensions.

A stored dimension may contain duplicate keys, so every lookup deduplicates on the join key first to prevent fan-out.
The joins have no broadcast hints: Spark broadcasts dimensions below ``spark.sql.autoBroadcastJoinThreshold``, and
otherwise uses a shuffle join and splits skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.functions.labels import normalize_label, surrogate_key
from tripstar.operators.relational import aggregate_for_skew_join, union_all
from tripstar.schemas import REGIONS, SOURCES, Dimension


def extract_members(trips: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per dimension key with its ``first_batch``, minimum label in that batch and total ``trips``.

    Trips are pre-aggregated by batch and label, so only distinct labels are normalized, hashed and sorted. The count
    is included in the ``min`` struct to stop Spark from optimizing that step away when ``trips`` is not selected.
    """
    key, label = dimension.key, dimension.label
    return (
        trips.filter(F.col(label).isNotNull())
        .groupBy("batch_id", label)
        .count()
        .groupBy(surrogate_key(label).alias(key))
        .agg(
            F.min(F.struct("batch_id", label, "count")).alias("first"),
            F.sum("count").alias("trips"),
        )
        .select(
            key, f"first.{label}", F.col("first.batch_id").alias("first_batch"), "trips"
        )
    )


def build_dimension(trips: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a dimension table from the given trips only."""
    return extract_members(trips, dimension).select(dimension.key, dimension.label)


def find_new_members(
    members: DataFrame, dim_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the members whose keys are not in the stored dimension."""
    return members.join(dim_df, dimension.key, "left_anti")


def merge_dimension(
    dim_df: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Append new members to the dimension, leaving existing rows unchanged."""
    return dim_df.unionByName(find_new_members(members, dim_df, dimension))


def preview_new_members(
    trips: DataFrame, regions: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return the members that loading the trips would insert into each dimension."""
    return union_all(
        find_new_members(extract_members(trips, dimension), dim_df, dimension).select(
            F.lit(dimension.label).alias("dimension"),
            F.col(dimension.key).alias("member_key"),
            F.col(dimension.label).alias("label"),
            "first_batch",
            "trips",
        )
        for dimension, dim_df in ((REGIONS, regions), (SOURCES, sources))
    )


def deduplicate_dimension(dim_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per non-null key, keeping the minimum label."""
    non_null_df = dim_df.filter(F.col(dimension.key).isNotNull())
    return aggregate_for_skew_join(
        non_null_df, [dimension.key], F.min(dimension.label).alias(dimension.label)
    )


def with_label(df: DataFrame, dim_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Add the label for each row's key, or null if the key is null or unknown."""
    return df.join(deduplicate_dimension(dim_df, dimension), dimension.key, "left")


def with_labels(df: DataFrame, regions: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the region and data source labels, placing each key and its label before the remaining columns."""
    labelled = with_label(with_label(df, regions, REGIONS), sources, SOURCES)
    dim_columns = [*REGIONS.schema.names, *SOURCES.schema.names]
    return labelled.select(
        *dim_columns, *(name for name in df.columns if name not in dim_columns)
    )


def lookup_keys(trips: DataFrame, regions: DataFrame, sources: DataFrame) -> DataFrame:
    """Add dimension keys to each trip by case-insensitive label lookup. Unmatched labels get a null key."""
    for dimension, dim_df in ((REGIONS, regions), (SOURCES, sources)):
        normalized = dim_df.withColumn("folded", normalize_label(dimension.label))
        key_lookup = aggregate_for_skew_join(
            normalized, ["folded"], F.min(dimension.key).alias(dimension.key)
        )
        trips = trips.join(
            key_lookup, normalize_label(dimension.label) == F.col("folded"), "left"
        ).drop("folded")
    return trips


def validate_foreign_keys(
    df: DataFrame, dim_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the rows with a lazy check that raises on evaluation if a non-null key is not in the dimension."""
    key = F.col(dimension.key)
    members = aggregate_for_skew_join(dim_df.select(key.alias("member")), ["member"])
    error_message = F.format_string(
        f"{dimension.table} lacks the key %s; load the dimension first", key
    )
    validated_key = F.when(key.eqNullSafe(F.col("member")), key).otherwise(
        F.raise_error(error_message)
    )
    return (
        df.join(members, key == F.col("member"), "left")
        .withColumn(dimension.key, validated_key)
        .drop("member")
    )
