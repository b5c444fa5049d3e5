"""Time series queries over the exported fact table and raw trips."""

from pyspark.sql import DataFrame, SparkSession

from tripstar.operators import trends
from tripstar.queries.inputs import table, tables
from tripstar.queries.sql_parts import LABELLED_FACT_CTE, UPLOAD_TIME_EXPR


def avg_trips_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average number of trips per week for each region."""
    return trends.avg_trips_per_week(
        *tables(spark, data_dir, "facttrips", "dimregions")
    )


AVG_TRIPS_PER_WEEK_SQL = f"""WITH {LABELLED_FACT_CTE}
SELECT region, sum(count_trips)::BIGINT AS trips, date_trunc('week', min(datetime))::DATE AS first_week,
       date_trunc('week', max(datetime))::DATE AS last_week, (last_week - first_week) // 7 + 1 AS weeks,
       trips / weeks AS trips_per_week
FROM labelled WHERE datetime IS NOT NULL GROUP BY 1"""


def daily_region_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled daily trip counts per region, with a 7-day rolling sum and week-over-week change."""
    return trends.daily_region_series(
        *tables(spark, data_dir, "facttrips", "dimregions")
    )


DAILY_REGION_SERIES_SQL = f"""WITH {LABELLED_FACT_CTE},
days AS (SELECT region, datetime::DATE AS trip_date, sum(count_trips) AS trips FROM labelled GROUP BY 1, 2),
calendar AS (
    SELECT region, unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY))::DATE AS trip_date
    FROM days GROUP BY 1),
filled AS (
    SELECT c.*, coalesce(d.trips, 0)::BIGINT AS trips
    FROM calendar c LEFT JOIN days d ON d.region IS NOT DISTINCT FROM c.region AND d.trip_date = c.trip_date)
SELECT *, sum(trips) OVER (PARTITION BY region ORDER BY trip_date ROWS 6 PRECEDING)::BIGINT AS trips_7d,
       trips - lag(trips, 7) OVER (PARTITION BY region ORDER BY trip_date) AS week_change
FROM filled"""


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 24 hours in each data source's trips, which may indicate missing uploads."""
    return trends.feed_gaps(*tables(spark, data_dir, "facttrips", "dimdatasources"))


FEED_GAPS_SQL = f"""WITH {LABELLED_FACT_CTE},
neighbours AS (
    SELECT cddatasource, datasource, lag(datetime) OVER (PARTITION BY cddatasource ORDER BY datetime) AS last_before,
           datetime AS first_after
    FROM labelled WHERE cddatasource IS NOT NULL AND datetime IS NOT NULL)
SELECT *, date_sub('hour', last_before, first_after) AS gap_hours
FROM neighbours WHERE first_after > last_before + INTERVAL 24 HOUR"""


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's trip distribution by day of week and hour."""
    return trends.hour_of_day_profile(table(spark, data_dir, "trips"))


HOUR_OF_DAY_PROFILE_SQL = """
WITH slots AS (
    SELECT lower(region) AS region, isodow(datetime)::INT AS weekday_no, hour(datetime)::INT AS hour_of_day,
           count(*) AS trips
    FROM trips WHERE datetime IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, trips / sum(trips) OVER (PARTITION BY region) AS region_share FROM slots"""


def weekly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly report completeness as the cumulative share of each week's trips received by each upload date."""
    return trends.weekly_completeness(table(spark, data_dir, "trips"))


WEEKLY_COMPLETENESS_SQL = f"""
WITH arrivals AS (
    SELECT date_trunc('week', datetime)::DATE AS week_start_date, ({UPLOAD_TIME_EXPR})::DATE AS upload_date,
           count(*) AS trips
    FROM trips WHERE datetime IS NOT NULL AND upload_date IS NOT NULL GROUP BY 1, 2)
SELECT *, (upload_date - week_start_date - 6)::INT AS days_after,
       (SELECT sum(b.trips) FILTER (b.upload_date <= a.upload_date) / sum(b.trips)
        FROM arrivals b WHERE b.week_start_date = a.week_start_date) AS known_share
FROM arrivals a"""


def unusual_region_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each region's daily trip counts, which may indicate duplicate or missing uploads."""
    return trends.unusual_region_days(table(spark, data_dir, "trips"))


UNUSUAL_REGION_DAYS_SQL = """
WITH counts AS (
    SELECT lower(region) AS region, datetime::DATE AS trip_date, count(*) AS trips
    FROM trips WHERE datetime IS NOT NULL GROUP BY 1, 2),
covered AS (SELECT DISTINCT trip_date FROM counts),
tested AS (
    SELECT trip_date FROM covered c
    WHERE (SELECT count(*) FROM covered e WHERE c.trip_date - e.trip_date IN (7, 14, 21, 28)) = 4),
compared AS (
    SELECT region, t.trip_date, coalesce(sum(trips) FILTER (c.trip_date = t.trip_date), 0)::BIGINT AS trips,
           coalesce(sum(trips) FILTER (c.trip_date < t.trip_date), 0) / 4 AS expected
    FROM tested t JOIN counts c ON t.trip_date - c.trip_date IN (0, 7, 14, 21, 28) GROUP BY 1, 2)
SELECT *, (trips - expected) / sqrt(expected + 1) AS score FROM compared WHERE abs(score) >= 4"""
