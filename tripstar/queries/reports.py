"""Reporting queries on the exported star schema."""

from pyspark.sql import DataFrame, SparkSession

from tripstar.operators import reports
from tripstar.queries.inputs import STAR_TABLES, tables
from tripstar.queries.sql_parts import LABELLED_FACT_CTE, TOP_REGIONS_CTE


def weekly_avg_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average trip count per hourly fact row, by region and week."""
    return reports.weekly_avg_trips(*tables(spark, data_dir, "facttrips", "dimregions"))


WEEKLY_AVG_TRIPS_SQL = f"""WITH {LABELLED_FACT_CTE}
SELECT region, date_trunc('week', datetime)::DATE AS week_start_date, avg(count_trips) AS weekly_avg_trips,
       (sum(count_trips) // count(*))::BIGINT AS whole_avg_trips
FROM labelled GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST"""


def latest_datasource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recent data source across the two regions with the most fact rows."""
    return reports.latest_datasource(*tables(spark, data_dir, *STAR_TABLES))


LATEST_DATASOURCE_SQL = f"""WITH {LABELLED_FACT_CTE}, {TOP_REGIONS_CTE}
SELECT datasource, max(datetime) AS datetime FROM labelled JOIN top_regions USING (cdregion)
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST LIMIT 1"""


def cheap_mobile_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regions in which the data source cheap_mobile has appeared."""
    return reports.regions_for_source(*tables(spark, data_dir, *STAR_TABLES))


CHEAP_MOBILE_REGIONS_SQL = f"""WITH {LABELLED_FACT_CTE}
SELECT DISTINCT region FROM labelled
WHERE cddatasource IN (SELECT cddatasource FROM dimdatasources WHERE lower(datasource) = 'cheap_mobile')"""


def region_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all regions by fact row count and by trip count."""
    return reports.region_ranking(*tables(spark, data_dir, "facttrips", "dimregions"))


REGION_RANKING_SQL = f"""WITH {LABELLED_FACT_CTE}
SELECT known_region AS cdregion, region, count(*) AS row_count, sum(count_trips)::BIGINT AS trips,
       rank() OVER (ORDER BY count(*) DESC) AS rank_by_rows,
       rank() OVER (ORDER BY sum(count_trips) DESC) AS rank_by_trips
FROM labelled GROUP BY 1, 2"""


def source_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-seen and last-seen timestamps per data source, to detect stale feeds."""
    return reports.source_last_seen(
        *tables(spark, data_dir, "facttrips", "dimdatasources")
    )


SOURCE_LAST_SEEN_SQL = f"""WITH {LABELLED_FACT_CTE}
SELECT datasource, min(datetime) AS first_seen, max(datetime) AS last_seen,
       date_sub('hour', max(datetime), (SELECT max(datetime) FROM facttrips)) AS hours_behind,
       sum(count_trips)::BIGINT AS trips
FROM labelled GROUP BY 1"""


def latest_datasource_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recent data source for each region."""
    return reports.latest_datasource_per_region(*tables(spark, data_dir, *STAR_TABLES))


LATEST_DATASOURCE_PER_REGION_SQL = f"""WITH {LABELLED_FACT_CTE},
newest AS (
    SELECT DISTINCT region, datasource, datetime FROM labelled
    QUALIFY datetime = max(datetime) OVER (PARTITION BY region))
SELECT region, min(datasource) AS datasource, datetime, count(*) AS tied_sources FROM newest GROUP BY 1, 3"""


def source_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each data source's share of trips per region."""
    return reports.source_share_by_region(*tables(spark, data_dir, *STAR_TABLES))


SOURCE_SHARE_BY_REGION_SQL = f"""WITH {LABELLED_FACT_CTE},
pairs AS (SELECT region, datasource, sum(count_trips)::BIGINT AS trips FROM labelled GROUP BY 1, 2)
SELECT *, trips / nullif(sum(trips) OVER (PARTITION BY region), 0) AS region_share,
       rank() OVER (PARTITION BY region ORDER BY trips DESC) AS source_rank
FROM pairs"""


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips by region, data source and month, with every subtotal."""
    return reports.dashboard_rollup(*tables(spark, data_dir, *STAR_TABLES))


DASHBOARD_ROLLUP_SQL = f"""WITH {LABELLED_FACT_CTE},
monthly AS (SELECT *, date_trunc('month', datetime)::DATE AS month_start FROM labelled)
SELECT grouping(region, datasource, month_start)::INT AS totalled, region, datasource, month_start,
       sum(count_trips)::BIGINT AS trips, count(*) AS row_count
FROM monthly GROUP BY CUBE (region, datasource, month_start) HAVING count(*) > 0"""
