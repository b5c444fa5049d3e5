"""Time series reports on trips.

Every window here runs over one row per day or per hour of the week, so its size is bounded by the calendar rather than
by the number of trips in a region or source.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.labels import normalize_label
from tripstar.functions.times import (
    DAY,
    HOUR,
    day_of,
    seconds_between,
    week_start,
    whole_units_between,
)
from tripstar.operators.dimensions import with_label
from tripstar.operators.trips import with_upload_time
from tripstar.schemas import REGIONS, SOURCES


def _drop_null_datetimes(df: DataFrame) -> DataFrame:
    return df.filter(F.col("datetime").isNotNull())


def daily_trips(fact: DataFrame) -> DataFrame:
    """Return total ``trips`` per region key and ``trip_date``, for the days that have fact rows."""
    by_region_day = _drop_null_datetimes(fact).groupBy(
        "cdregion", day_of("datetime").alias("trip_date")
    )
    return by_region_day.agg(F.sum("count_trips").alias("trips"))


def avg_trips_per_week(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Return each region's average weekly trips from its first week to its last, including weeks with no trips."""
    totals_by_key = (
        _drop_null_datetimes(fact)
        .groupBy("cdregion")
        .agg(
            F.sum("count_trips").alias("trips"),
            F.min("datetime").alias("first"),
            F.max("datetime").alias("last"),
        )
    )
    return (
        with_label(totals_by_key, regions, REGIONS)
        .groupBy("region")
        .agg(
            F.sum("trips").alias("trips"),
            week_start(F.min("first")).alias("first_week"),
            week_start(F.max("last")).alias("last_week"),
        )
        .withColumn(
            "weeks", (F.datediff("last_week", "first_week") / 7 + 1).cast("long")
        )
        .withColumn("trips_per_week", F.col("trips") / F.col("weeks"))
    )


def daily_region_series(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Return a gap-filled daily series per region, with a rolling 7-day total and the week-over-week change."""
    by_date = Window.partitionBy("region").orderBy("trip_date")
    date_range = F.sequence(
        "trip_date",
        F.coalesce(F.date_sub(F.lead("trip_date").over(by_date), 1), "trip_date"),
    )
    gap_filled = (
        with_label(daily_trips(fact), regions, REGIONS)
        .groupBy("region", "trip_date")
        .agg(F.sum("trips").alias("trips"))
        .withColumn("days", date_range)
        .select(
            "region", "trips", F.posexplode("days").alias("days_after", "trip_date")
        )
        .select(
            "region",
            "trip_date",
            F.when(F.col("days_after") == 0, F.col("trips"))
            .otherwise(0)
            .alias("trips"),
        )
    )
    return gap_filled.select(
        "*",
        F.sum("trips").over(by_date.rowsBetween(-6, 0)).alias("trips_7d"),
        (F.col("trips") - F.lag("trips", 7).over(by_date)).alias("week_change"),
    )


def feed_gaps(fact: DataFrame, sources: DataFrame) -> DataFrame:
    """Find gaps of more than 24 hours between consecutive timestamps of a data source.

    Such a gap can't fall within one date, so only the first and last timestamps of each day need to be compared.
    """
    daily_bounds = (
        _drop_null_datetimes(fact)
        .filter(F.col("cddatasource").isNotNull())
        .groupBy("cddatasource", day_of("datetime").alias("day"))
        .agg(F.min("datetime").alias("first_after"), F.max("datetime").alias("day_end"))
    )
    gaps = daily_bounds.withColumn(
        "last_before",
        F.lag("day_end").over(Window.partitionBy("cddatasource").orderBy("day")),
    )
    gaps = gaps.filter(seconds_between("last_before", "first_after") > DAY)
    hours = whole_units_between("last_before", "first_after", HOUR).alias("gap_hours")
    return with_label(gaps, sources, SOURCES).select(
        "cddatasource", "datasource", "last_before", "first_after", hours
    )


def hour_of_day_profile(trips: DataFrame) -> DataFrame:
    """Count each region's trips by weekday (1 is Monday) and hour, with each count's share of the region's total."""
    return (
        _drop_null_datetimes(trips)
        .groupBy(
            normalize_label("region").alias("region"),
            (F.weekday(day_of("datetime")) + 1).alias("weekday_no"),
            F.hour("datetime").alias("hour_of_day"),
        )
        .agg(F.count("*").alias("trips"))
        .withColumn(
            "region_share",
            F.col("trips") / F.sum("trips").over(Window.partitionBy("region")),
        )
    )


def weekly_completeness(trips: DataFrame) -> DataFrame:
    """Count each week's trips by upload date, with the cumulative share received by the end of that date.

    ``days_after`` counts from the week's Sunday. ``known_share`` shows how complete a weekly report was on that date.
    """
    by_week = Window.partitionBy("week_start_date")
    upload_date = day_of("uploaded").alias("upload_date")
    cumulative_trips = F.sum("trips").over(by_week.orderBy("upload_date"))
    return (
        with_upload_time(_drop_null_datetimes(trips))
        .groupBy(week_start("datetime").alias("week_start_date"), upload_date)
        .agg(F.count("*").alias("trips"))
        .withColumn("days_after", F.datediff("upload_date", "week_start_date") - 6)
        .withColumn("known_share", cumulative_trips / F.sum("trips").over(by_week))
    )


def unusual_region_days(
    trips: DataFrame, weeks: int = 4, threshold: float = 4.0
) -> DataFrame:
    """Detect anomalous daily trip counts, compared with the region's same-weekday mean over the previous ``weeks``.

    ``score`` is the deviation from that mean in Poisson standard deviations. A day is scored only if it and all its
    baseline days have trips in some region. Each count is replicated to the later dates that use it as a baseline, so
    that a region whose trips drop to zero is still scored.
    """
    counts = (
        _drop_null_datetimes(trips)
        .groupBy(
            normalize_label("region").alias("region"), day_of("datetime").alias("day")
        )
        .count()
    )
    weeks_ago = F.col("weeks_ago")

    def explode_week_offsets(df: DataFrame) -> DataFrame:
        exploded = df.withColumn(
            "weeks_ago", F.explode(F.sequence(F.lit(0), F.lit(weeks)))
        )
        return exploded.withColumn("trip_date", F.date_add("day", weeks_ago * 7))

    observed_days = (
        _drop_null_datetimes(trips).select(day_of("datetime").alias("day")).distinct()
    )
    eligible_days = (
        explode_week_offsets(observed_days)
        .groupBy("trip_date")
        .count()
        .filter(F.col("count") == weeks + 1)
    )
    return (
        explode_week_offsets(counts)
        .join(eligible_days, "trip_date", "left_semi")
        .groupBy("region", "trip_date")
        .agg(
            F.sum(F.when(weeks_ago == 0, F.col("count")).otherwise(0)).alias("trips"),
            (F.sum(F.when(weeks_ago > 0, F.col("count")).otherwise(0)) / weeks).alias(
                "expected"
            ),
        )
        .withColumn(
            "score",
            (F.col("trips") - F.col("expected")) / F.sqrt(F.col("expected") + 1),
        )
        .filter(F.abs("score") >= threshold)
    )
