"""Distributed connected components for graphs too large for a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm.jobs import Steps
from tripstar.operators.relational import aggregate_for_skew_join


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return aggregate_for_skew_join(
        edges, ["high"], F.min("low").alias("lowest")
    ).withColumnRenamed("high", join_key)


def component_roots(edges: DataFrame, steps: Steps) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component. Edges must have ``high > low``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until convergence, which takes few
    iterations even for long paths. Each step is a partial aggregation and a join, so nodes may have any degree.
    """
    high = F.col("high")
    low = F.col("low")
    lowest = F.col("lowest")
    while True:
        large_star_df = edges.join(_min_neighbours(edges, "low"), "low", "left").select(
            high,
            F.coalesce(lowest, low).alias("low"),
            lowest.isNotNull().alias("moved"),
        )
        small_star_df = large_star_df.join(
            _min_neighbours(large_star_df, "high"), "high"
        ).select(
            F.when(low == lowest, high).otherwise(low).alias("high"),
            lowest.alias("low"),
            (F.col("moved") | (low != lowest)).alias("moved"),
        )
        edges = steps.store(
            small_star_df.groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return edges.select(high.alias("node"), low.alias("root"))
