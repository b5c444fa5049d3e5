"""Data quality checks on the exported batches and star schema, and previews of the changes a load would make."""

from pyspark.sql import DataFrame, SparkSession

from tripstar.operators import dimensions, duplicates, facts, quality
from tripstar.queries.inputs import STAR_TABLES, table, tables
from tripstar.queries.sql_parts import (
    BATCH_CONTENTS_CTE,
    KEYED_TRIPS_CTE,
    TRIP_COLUMNS,
    UPLOAD_TIME_EXPR,
    members,
)
from tripstar.schemas import REQUIRED_COLUMNS


def batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw batch: row count, duplicates, nulls, time range and late-arriving trips."""
    return quality.batch_profile(table(spark, data_dir, "trips"))


BATCH_PROFILE_SQL = f"""
WITH deadlines AS (SELECT batch_id, lag({UPLOAD_TIME_EXPR}) OVER (ORDER BY batch_id) AS deadline FROM trips GROUP BY 1)
SELECT batch_id, count(*) AS trips, count(*) - count(DISTINCT row({TRIP_COLUMNS})) AS repeated_trips,
       count(DISTINCT lower(region)) AS regions, count(DISTINCT lower(datasource)) AS datasources,
       count(*) - count(region) AS null_regions, count(*) - count(datasource) AS null_datasources,
       count(*) - count(datetime) AS null_times, min(datetime) AS first_trip, max(datetime) AS last_trip,
       count(*) FILTER (datetime < deadline) AS late_trips
FROM trips JOIN deadlines USING (batch_id) GROUP BY 1"""


def resubmitted_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips in each batch that duplicate earlier uploads and would be double-counted."""
    return duplicates.resubmitted_batches(table(spark, data_dir, "trips"))


RESUBMITTED_BATCHES_SQL = f"""WITH {BATCH_CONTENTS_CTE},
marked AS (SELECT batch_id, batch_id > min(batch_id) OVER (PARTITION BY {TRIP_COLUMNS}) AS seen FROM trips)
SELECT batch_id, count(*) AS trips, count(*) FILTER (seen) AS seen_before, same_as
FROM marked JOIN repeats USING (batch_id) GROUP BY ALL"""


def batch_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's duplicate trips by the earlier batch they first appeared in, to trace overlapping uploads."""
    return duplicates.batch_overlaps(table(spark, data_dir, "trips"))


BATCH_OVERLAPS_SQL = f"""
WITH traced AS (SELECT batch_id, min(batch_id) OVER (PARTITION BY {TRIP_COLUMNS}) AS first_batch FROM trips)
SELECT batch_id, first_batch, count(*) AS trips FROM traced WHERE batch_id > first_batch GROUP BY 1, 2"""


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels with multiple spelling variants, which split or inflate a dimension member's counts."""
    return quality.label_spellings(table(spark, data_dir, "trips"))


LABEL_SPELLINGS_SQL = """
WITH spellings AS (
    SELECT dimension, spelling, nfc_normalize(trim(lower(spelling), ' ')) AS family, count(*) AS trips
    FROM (SELECT 'region', region FROM trips UNION ALL SELECT 'datasource', datasource FROM trips)
         AS used(dimension, spelling)
    WHERE spelling IS NOT NULL GROUP BY 1, 2)
SELECT *, count(DISTINCT lower(spelling)) OVER kin AS family_keys,
       row_number() OVER (kin ORDER BY trips DESC, spelling) = 1 AS preferred
FROM spellings WINDOW kin AS (PARTITION BY dimension, family) QUALIFY count(*) OVER kin > 1"""


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the star schema for duplicate, null and orphaned keys, and for duplicates at the fact grain."""
    return quality.star_integrity_audit(*tables(spark, data_dir, *STAR_TABLES))


STAR_INTEGRITY_AUDIT_SQL = """
SELECT 'facttrips' AS table_name, 'null_hour' AS check_name, count(*) - count(datetime) AS violations FROM facttrips
UNION ALL SELECT 'facttrips', 'repeated_cell', count(*) - count(DISTINCT row(cdregion, cddatasource, datetime))
          FROM facttrips""" + "".join(
    f"""
UNION ALL SELECT 'dim{label}s', 'null_key', count(*) - count(cd{label}) FROM dim{label}s
UNION ALL SELECT 'dim{label}s', 'repeated_key', count(cd{label})
          FROM (SELECT cd{label} FROM dim{label}s GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'dim{label}s', 'unused_key', count(DISTINCT cd{label})
          FROM dim{label}s ANTI JOIN facttrips USING (cd{label})
UNION ALL SELECT 'facttrips', 'null_{label}', count(*) - count(cd{label}) FROM facttrips
UNION ALL SELECT 'facttrips', 'orphan_{label}', count(cd{label})
          FROM facttrips ANTI JOIN dim{label}s USING (cd{label})"""
    for label in ("region", "datasource")
)


def lookup_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the surrogate keys for each raw trip. Labels not yet in the dimensions get null keys."""
    trips, regions, sources = tables(
        spark, data_dir, "trips", "dimregions", "dimdatasources"
    )
    return dimensions.lookup_keys(
        trips.select("batch_id", *REQUIRED_COLUMNS), regions, sources
    )


LOOKUP_TRIP_KEYS_SQL = """
SELECT batch_id, region, datasource, datetime,
       (SELECT min(cdregion) FROM dimregions d WHERE lower(d.region) = lower(t.region)) AS cdregion,
       (SELECT min(cddatasource) FROM dimdatasources d WHERE lower(d.datasource) = lower(t.datasource)) AS cddatasource
FROM trips t"""


def new_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the regions and data sources a load would insert, with their first batch and trip count."""
    return dimensions.preview_new_members(
        *tables(spark, data_dir, "trips", "dimregions", "dimdatasources")
    )


NEW_DIMENSION_MEMBERS_SQL = f"""WITH {members("region")}, {members("datasource")}
SELECT 'region' AS dimension, cdregion AS member_key, region AS label, first_batch, trips
FROM region_members ANTI JOIN dimregions USING (cdregion)
UNION ALL SELECT 'datasource', * FROM datasource_members ANTI JOIN dimdatasources USING (cddatasource)"""


def merge_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows each batch would insert and update, with the table's running totals after each merge."""
    return facts.count_merge_changes(*tables(spark, data_dir, "trips", "facttrips"))


MERGE_CHANGE_COUNTS_SQL = f"""WITH {KEYED_TRIPS_CTE},
stored_cells AS (SELECT DISTINCT row(cdregion, cddatasource, datetime)::VARCHAR AS cell FROM facttrips),
touched AS (
    SELECT batch_id, row(cdregion, cddatasource, trip_hour)::VARCHAR AS cell, count(*) AS trips
    FROM keyed GROUP BY 1, 2),
judged AS (
    SELECT *, cell IN (SELECT cell FROM stored_cells) OR batch_id > min(batch_id) OVER (PARTITION BY cell) AS known
    FROM touched),
batches AS (
    SELECT batch_id, sum(trips)::BIGINT AS trips, count(*) FILTER (NOT known) AS inserted_cells,
           count(*) FILTER (known) AS updated_cells
    FROM judged GROUP BY 1)
SELECT *, ((SELECT count(*) FROM stored_cells) + sum(inserted_cells) OVER so_far)::BIGINT AS cells_after,
       ((SELECT coalesce(sum(count_trips), 0) FROM facttrips) + sum(trips) OVER so_far)::BIGINT AS trips_after
FROM batches WINDOW so_far AS (ORDER BY batch_id)"""
