"""Queries that run the legacy logic on the exported tables, for comparison during a migration."""

from pyspark.sql import DataFrame, SparkSession

from tripstar.operators import legacy
from tripstar.queries.inputs import STAR_TABLES, table, tables
from tripstar.queries.sql_parts import KEYED_TRIPS_CTE


def cheap_mobile_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy cheap_mobile report, whose source test removes nothing."""
    return legacy.regions_for_source(*tables(spark, data_dir, *STAR_TABLES))


CHEAP_MOBILE_AS_WRITTEN_SQL = (
    "SELECT DISTINCT region FROM facttrips LEFT JOIN dimregions USING (cdregion)"
)


def legacy_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both dimensions after merging all batches on exact, case-sensitive labels."""
    return legacy.merge_dimensions(
        *tables(spark, data_dir, "trips", "dimregions", "dimdatasources")
    )


LEGACY_DIMENSION_MERGE_SQL = " UNION ALL ".join(
    f"""
SELECT '{label}' AS dimension, cd{label} AS member_key, {label} AS label FROM dim{label}s
UNION ALL SELECT DISTINCT '{label}', sha256(lower({label})), {label}
          FROM trips ANTI JOIN dim{label}s USING ({label}) WHERE {label} IS NOT NULL
UNION ALL SELECT '{label}', NULL, NULL FROM trips WHERE {label} IS NULL GROUP BY batch_id"""
    for label in ("region", "datasource")
)


def legacy_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy fact table, where case variants inflate the counts, with the true counts for comparison."""
    return legacy.build_fact(table(spark, data_dir, "trips"))


LEGACY_FACT_MERGE_SQL = f"""WITH {KEYED_TRIPS_CTE},
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS trip_no FROM keyed),
region_spellings AS (SELECT cdregion, min(batch_id) AS since FROM keyed GROUP BY cdregion, region),
source_spellings AS (SELECT cddatasource, min(batch_id) AS since FROM keyed GROUP BY cddatasource, datasource)
SELECT t.cdregion, t.cddatasource, trip_hour AS datetime, count(*) AS count_trips, count(DISTINCT trip_no) AS true_trips
FROM numbered t
LEFT JOIN region_spellings r ON r.cdregion = t.cdregion AND r.since <= t.batch_id
LEFT JOIN source_spellings s ON s.cddatasource = t.cddatasource AND s.since <= t.batch_id
GROUP BY 1, 2, 3, CASE WHEN t.cdregion IS NULL OR t.cddatasource IS NULL OR trip_hour IS NULL THEN batch_id END"""
