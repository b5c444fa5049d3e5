"""Generic relational operators that Spark lacks, or whose built-in equivalents perform poorly on skewed data."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.runtime import shuffle_partitions

_COPIES_PER_CHUNK = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the key columns from ``left``."""
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def full_outer_join_null_safe(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Perform a null-safe full outer join of DataFrames that have one row per key and share only the key columns.

    Implemented as an aggregation so that Spark never broadcasts a side. With a join it might, because fact table files
    are very small on disk.
    """
    unioned = union_all(dfs)
    return unioned.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in keys)
    )


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``groupBy(keys).agg(...)`` for a result that will be joined to skewed data on the same keys.

    Spark splits a skewed join only if both sides come directly from a shuffle, and it skips the shuffle for an
    aggregate that is already partitioned by the keys. Returning the keys as aggregates hides that from the planner.
    """
    group_cols = {f"group_{key}": F.col(key) for key in keys}
    key_aggregates = [F.any_value(key).alias(key) for key in keys]
    return (
        df.withColumns(group_cols)
        .groupBy(*group_cols)
        .agg(*key_aggregates, *aggregates)
        .drop(*group_cols)
    )


def with_running_total(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    bucket: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``value_col`` per group of ``keys``, and ``group_total``.

    Rows are ordered by ``bucket``, then ``order_by``. Each bucket is summed independently and offset by the total of
    the preceding buckets, so a window partition holds one bucket, or one row per bucket, but never a whole group.
    """
    group_window = Window.partitionBy(*keys)
    offsets = (
        df.groupBy(*keys, bucket)
        .agg(F.sum(value_col).alias("bucket_total"))
        .select(
            *keys,
            bucket,
            (
                F.sum("bucket_total").over(group_window.orderBy(bucket))
                - F.col("bucket_total")
            ).alias("bucket_offset"),
            F.sum("bucket_total").over(group_window).alias("group_total"),
        )
    )
    cumulative_window = (
        Window.partitionBy(*keys, bucket)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        join_null_safe(df, offsets, [*keys, bucket])
        .withColumn(
            "running_total",
            F.col("bucket_offset") + F.sum(value_col).over(cumulative_window),
        )
        .drop("bucket_offset")
    )


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = _COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_col`` times, with a 1-based index in ``copy``. Large counts are split across tasks."""
    count = F.col(count_col)
    chunks = df.filter(count > 0).withColumn(
        "first_copy", F.explode(F.sequence(F.lit(1), count, F.lit(chunk)))
    )
    copy_indices = F.sequence(
        "first_copy", F.least(F.col("first_copy") + (chunk - 1), count)
    )
    # Repartition explicitly: Spark sizes partitions by bytes and would otherwise put all chunks in one task.
    repartitioned = chunks.repartition(
        shuffle_partitions(df.sparkSession), *chunks.columns
    )
    return repartitioned.withColumn("copy", F.explode(copy_indices)).drop(
        count_col, "first_copy"
    )
