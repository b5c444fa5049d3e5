"""Reports on the star schema.

Each report aggregates the fact table by key before joining labels, so joins, windows and sorts run on summaries whose
size is bounded by dimension cardinality and the date range, regardless of region skew. Unknown keys get a null label.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.labels import normalize_label, label_equals
from tripstar.functions.times import (
    HOUR,
    month_start,
    week_bucket,
    week_start,
    whole_units_between,
)
from tripstar.operators.dimensions import deduplicate_dimension, with_label, with_labels
from tripstar.operators.relational import union_all
from tripstar.schemas import REGIONS, SOURCES

CHEAP_MOBILE = "cheap_mobile"


def _volume_aggregates() -> list[Column]:
    return [F.sum("count_trips").alias("trips"), F.count("*").alias("row_count")]


def _total_volume_aggregates() -> list[Column]:
    return [F.sum("trips").alias("trips"), F.sum("row_count").alias("row_count")]


def weekly_mean(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the mean trips per fact row for each region and week, both exact and truncated to an integer.

    Hours without trips have no fact row, so they don't lower the mean.
    """
    weekly_totals = fact.groupBy(
        "cdregion", week_start("datetime").alias("week_start_date")
    ).agg(*_volume_aggregates())
    trips, rows = F.sum("trips"), F.sum("row_count")
    return (
        with_label(weekly_totals, regions, REGIONS)
        .groupBy("region", "week_start_date")
        .agg(
            (trips / rows).alias("weekly_avg_trips"),
            F.call_function("div", trips, rows).alias("whole_avg_trips"),
        )
    )


def weekly_avg_trips(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Return ``weekly_mean`` sorted by region and week, nulls last."""
    return weekly_mean(fact, regions).orderBy(
        F.asc_nulls_last("region"), F.asc_nulls_last("week_start_date")
    )


def region_weekly_stats(fact: DataFrame, regions: DataFrame, name: str) -> DataFrame:
    """Return weekly fact row count, trips and trips per row for region ``name`` (case-insensitive), sorted by week."""
    return (
        fact.join(regions.filter(label_equals("region", name)), "cdregion", "left_semi")
        .groupBy(
            normalize_label(F.lit(name)).alias("region"),
            week_start("datetime").alias("week_start_date"),
        )
        .agg(*reversed(_volume_aggregates()))
        .withColumn("weekly_avg_trips", F.col("trips") / F.col("row_count"))
        .orderBy(F.asc_nulls_last("week_start_date"))
    )


def region_activity(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Count fact rows and trips per region. Null and unknown keys are grouped into one row with a null key."""
    unique_regions = deduplicate_dimension(regions, REGIONS)
    return (
        fact.groupBy(F.col("cdregion").alias("fact_key"))
        .agg(*_volume_aggregates())
        .join(unique_regions, F.col("fact_key") == F.col("cdregion"), "left")
        .groupBy("cdregion", "region")
        .agg(*_total_volume_aggregates())
        .select("cdregion", "region", "row_count", "trips")
    )


def region_ranking(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Return ``region_activity`` with each region's rank by row count and by trips. Ties share a rank."""
    ranks = {
        name: F.rank()
        .over(Window.orderBy(F.desc(measure)))
        .cast("long")  # Unpartitioned, but only one row per region.
        for name, measure in (("rank_by_rows", "row_count"), ("rank_by_trips", "trips"))
    }
    return region_activity(fact, regions).withColumns(ranks)


def top_regions(fact: DataFrame, regions: DataFrame, count: int = 2) -> DataFrame:
    """Return the top ``count`` regions by fact row count, breaking ties by ascending label, then key."""
    sort_order = [
        F.desc("row_count"),
        F.asc_nulls_last("region"),
        F.asc_nulls_last("cdregion"),
    ]
    return (
        region_activity(fact, regions).drop("trips").orderBy(*sort_order).limit(count)
    )


def filter_by_regions(fact: DataFrame, selected_regions: DataFrame) -> DataFrame:
    """Return the fact rows whose region key is in ``selected_regions``. Null keys never match."""
    return fact.join(selected_regions, "cdregion", "left_semi")


def source_activity(fact: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the first hour, last hour and trip count per data source label."""

    def metrics(first_col: str, last_col: str, trips_col: str) -> list[Column]:
        return [
            F.min(first_col).alias("first_seen"),
            F.max(last_col).alias("last_seen"),
            F.sum(trips_col).alias("trips"),
        ]

    per_key = fact.groupBy("cddatasource").agg(
        *metrics("datetime", "datetime", "count_trips")
    )
    return (
        with_label(per_key, sources, SOURCES)
        .groupBy("datasource")
        .agg(*metrics("first_seen", "last_seen", "trips"))
    )


def source_last_seen(fact: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``source_activity`` with each source's lag in hours behind the most recent one, to detect stale feeds."""
    max_last_seen = F.max("last_seen").over(
        Window.partitionBy()
    )  # Unpartitioned, but only one row per source.
    hours_behind = whole_units_between("last_seen", max_last_seen, HOUR).alias(
        "hours_behind"
    )
    return source_activity(fact, sources).select(
        "datasource", "first_seen", "last_seen", hours_behind, "trips"
    )


def most_recent_source(fact: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the most recently seen data source and its timestamp.

    Ties are broken by ascending label. An empty fact table returns no rows.
    """
    return (
        source_activity(fact, sources)
        .select("datasource", F.col("last_seen").alias("datetime"))
        .orderBy(F.desc_nulls_last("datetime"), F.asc_nulls_last("datasource"))
        .limit(1)
    )


def latest_datasource(
    fact: DataFrame, regions: DataFrame, sources: DataFrame, count: int = 2
) -> DataFrame:
    """Return the most recently seen data source across the top ``count`` regions combined."""
    return most_recent_source(
        filter_by_regions(fact, top_regions(fact, regions, count)), sources
    )


def latest_datasource_per_region(
    fact: DataFrame, regions: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return each region's latest hour, the minimum source label in that hour and the number of tied sources."""
    latest_hour = F.max("datetime").alias("datetime")
    latest_per_pair = (
        fact.filter(F.col("datetime").isNotNull())
        .groupBy("cdregion", "cddatasource")
        .agg(latest_hour)
    )
    return (
        with_labels(latest_per_pair, regions, sources)
        .groupBy("region", "datasource")
        .agg(latest_hour)
        .withColumn(
            "recency",
            F.rank().over(Window.partitionBy("region").orderBy(F.desc("datetime"))),
        )
        .filter(F.col("recency") == 1)
        .groupBy("region")
        .agg(
            F.min("datasource").alias("datasource"),
            latest_hour,
            F.count("*").alias("tied_sources"),
        )
    )


def get_distinct_regions(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the distinct region labels in the fact table, including null."""
    return (
        with_label(fact.select("cdregion").distinct(), regions, REGIONS)
        .select("region")
        .distinct()
    )


def regions_for_source(
    fact: DataFrame, regions: DataFrame, sources: DataFrame, name: str = CHEAP_MOBILE
) -> DataFrame:
    """Return the regions in which data source ``name`` (case-insensitive) appears."""
    return get_distinct_regions(
        fact.join(
            sources.filter(label_equals("datasource", name)),
            "cddatasource",
            "left_semi",
        ),
        regions,
    )


def tag_source(
    fact: DataFrame, sources: DataFrame, name: str = CHEAP_MOBILE
) -> DataFrame:
    """Return all fact rows, with ``datasource`` populated only where the source matches ``name``."""
    return with_label(fact, sources.filter(label_equals("datasource", name)), SOURCES)


def standard_reports(
    fact: DataFrame, regions: DataFrame, sources: DataFrame
) -> DataFrame:
    """The weekly, latest-source and cheap_mobile reports in one table, told apart by ``report``."""
    reports = {
        "weekly": weekly_mean(fact, regions).withColumn(
            "datetime", week_bucket("week_start_date")
        ),
        "latest": latest_datasource(fact, regions, sources),
        CHEAP_MOBILE: regions_for_source(fact, regions, sources),
    }
    unioned = union_all(
        df.withColumn("report", F.lit(name)) for name, df in reports.items()
    )
    return unioned.select(
        "report", "region", "datasource", "datetime", "weekly_avg_trips"
    )


def key_pair_summary(fact: DataFrame) -> DataFrame:
    """Return the fact row count, trip count and time range per region key and data source key."""
    return (
        fact.groupBy("cdregion", "cddatasource")
        .agg(
            *_volume_aggregates(),
            F.min("datetime").alias("first_hour"),
            F.max("datetime").alias("last_hour")
        )
        .select(
            "cdregion", "cddatasource", "row_count", "trips", "first_hour", "last_hour"
        )
    )


def source_share_by_region(
    fact: DataFrame, regions: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return each source's trip count, share and rank within each region. Ties share a rank."""
    pair_totals = fact.groupBy("cdregion", "cddatasource").agg(
        F.sum("count_trips").alias("trips")
    )
    region_window = Window.partitionBy("region")
    return (
        with_labels(pair_totals, regions, sources)
        .groupBy("region", "datasource")
        .agg(F.sum("trips").alias("trips"))
        .withColumn(
            "region_share", F.try_divide("trips", F.sum("trips").over(region_window))
        )
        .withColumn(
            "source_rank",
            F.rank().over(region_window.orderBy(F.desc("trips"))).cast("long"),
        )
    )


def dashboard_rollup(
    fact: DataFrame, regions: DataFrame, sources: DataFrame
) -> DataFrame:
    """Count trips and fact rows by region, source and month, including all subtotals.

    ``totalled`` is the grouping ID, a bitmask that distinguishes subtotal nulls from nulls in the data: 4 if regions
    are rolled up, 2 for sources and 1 for months. The fact table is pre-aggregated by month, so the cube's 8x row
    expansion applies only to the monthly totals.
    """
    monthly_totals = fact.groupBy(
        "cdregion", "cddatasource", month_start("datetime").alias("month_start")
    ).agg(*_volume_aggregates())
    return (
        with_labels(monthly_totals, regions, sources)
        .cube("region", "datasource", "month_start")
        .agg(F.grouping_id().cast("int").alias("totalled"), *_total_volume_aggregates())
        .select("totalled", "region", "datasource", "month_start", "trips", "row_count")
    )
