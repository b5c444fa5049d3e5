"""Rebuild, repair and correction queries, run on a scratch lake seeded from the exported tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.operators import corrections
from tripstar.operators.dimensions import with_labels
from tripstar.operators.facts import aggregate_hourly_counts
from tripstar.operators.relational import join_null_safe, full_outer_join_null_safe
from tripstar.plans import maintenance, weekly_report
from tripstar.plans.counts import add_batches
from tripstar.queries.inputs import STAR_TABLES, create_lake_from_export, tables
from tripstar.queries.sql_parts import (
    BATCH_CONTENTS_CTE,
    HISTORY_CELLS_CTE,
    KEYED_TRIPS_CTE,
    LABELLED_FACT_CTE,
    members,
    surviving_keys_cte,
)
from tripstar.runtime import materialized
from tripstar.schemas import FACT_GRAIN, FACT_TABLE, REGIONS
from tripstar.sources.lake import Lake


def _add_all_batches_to_fact(lake: Lake) -> None:
    batch_ids = lake.raw.batch_ids()
    with lake.fact.writing():
        trips_df = lake.raw.open(batch_ids).trips
        add_batches(lake, batch_ids, trips_df, aggregate_hourly_counts(trips_df))


def rebuild_star_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both dimensions and the fact table from the raw layer alone. Return the labelled fact table."""
    lake = create_lake_from_export(spark, data_dir)
    maintenance.rebuild_star(lake)
    return with_labels(*lake.star())


REBUILD_STAR_FROM_RAW_SQL = f"""WITH {KEYED_TRIPS_CTE}, {members("region")}, {members("datasource")}
SELECT cdregion, region, cddatasource, datasource, datetime, count_trips
FROM trip_cells LEFT JOIN region_members USING (cdregion) LEFT JOIN datasource_members USING (cddatasource)"""


def repair_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate dimensions by key and merge fact rows by grain. Return the fact table with merged row counts."""
    lake = create_lake_from_export(spark, data_dir, *STAR_TABLES)
    fact_df = maintenance.repair_star(lake)
    _, regions_df, sources_df = lake.star()
    return with_labels(fact_df, regions_df, sources_df)


REPAIR_STAR_SQL = f"""WITH {LABELLED_FACT_CTE}
SELECT cdregion, region, cddatasource, datasource, datetime, sum(count_trips)::BIGINT AS count_trips,
       count(*) AS merged_rows
FROM labelled GROUP BY ALL"""


def retract_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches into the fact table, then retract duplicates of earlier batches. Return the changed rows."""
    lake = create_lake_from_export(spark, data_dir, FACT_TABLE)
    _add_all_batches_to_fact(lake)
    duplicate_ids = maintenance.resubmissions(lake)
    # Force a sort-merge join: these keys compress so well that Spark would underestimate their size and broadcast them.
    keys_df = materialized(
        aggregate_hourly_counts(lake.raw.open(duplicate_ids).trips).select(*FACT_GRAIN)
    ).hint("merge")

    def read_affected_counts(alias: str) -> DataFrame:
        return join_null_safe(
            lake.fact.read(), keys_df, FACT_GRAIN, "left_semi"
        ).withColumnRenamed("count_trips", alias)

    before_df = materialized(read_affected_counts("count_before"))
    maintenance.retract(lake, duplicate_ids)
    return full_outer_join_null_safe(
        FACT_GRAIN, before_df, read_affected_counts("count_after")
    ).fillna(0, "count_after")


RETRACT_RESUBMISSIONS_SQL = f"""WITH {KEYED_TRIPS_CTE}, {BATCH_CONTENTS_CTE},
entries AS (
    SELECT *, false AS retracted FROM facttrips
    UNION ALL SELECT cdregion, cddatasource, trip_hour, 1, same_as IS NOT NULL FROM keyed JOIN repeats USING (batch_id))
SELECT cdregion, cddatasource, datetime, sum(count_trips)::BIGINT AS count_before,
       (sum(count_trips) FILTER (NOT retracted))::BIGINT AS count_after
FROM entries GROUP BY 1, 2, 3 HAVING bool_or(retracted)"""


def refresh_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weekly report, load all batches into the fact table and refresh the report. Return the changed rows."""
    lake = create_lake_from_export(spark, data_dir, FACT_TABLE)
    report_table = weekly_report.get_report_table(lake)
    join_keys = weekly_report.REPORT_KEY
    weekly_report.store_report(lake)
    column_renames = {"trips": "trips_before", "weekly_avg_trips": "avg_before"}
    before_df = materialized(
        report_table.read().drop("cells").withColumnsRenamed(column_renames)
    )
    _add_all_batches_to_fact(lake)
    weekly_report.refresh_report(lake, lake.raw.batch_ids())
    return (
        full_outer_join_null_safe(join_keys, report_table.read(), before_df)
        .withColumn("new_trips", F.col("trips") - F.coalesce("trips_before", F.lit(0)))
        .filter(F.col("new_trips") > 0)
        .select(
            *join_keys,
            "new_trips",
            "avg_before",
            F.col("weekly_avg_trips").alias("avg_after"),
        )
    )


REFRESH_WEEKLY_REPORT_SQL = f"""WITH {KEYED_TRIPS_CTE},
entries AS (SELECT *, false AS is_new FROM facttrips UNION ALL SELECT *, true FROM trip_cells)
SELECT cdregion, date_trunc('week', datetime)::DATE AS week_start_date,
       (sum(count_trips) FILTER (is_new))::BIGINT AS new_trips,
       sum(count_trips) FILTER (NOT is_new) / count(DISTINCT row(cddatasource, datetime)) FILTER (NOT is_new)
           AS avg_before,
       sum(count_trips) / count(DISTINCT row(cddatasource, datetime)) AS avg_after
FROM entries GROUP BY 1, 2 HAVING bool_or(is_new)"""


def region_weekly_report(
    spark: SparkSession,
    data_dir: str,
    region: str = "ЖАРВЕНУКС",
    start_date: date = date(2024, 6, 1),
    end_date: date = date(2024, 11, 30),
) -> DataFrame:
    """Partition the exported fact rows as is by week, then report on one region, reading only the weeks in range."""
    lake = create_lake_from_export(spark, data_dir, FACT_TABLE, REGIONS.table)
    lake.fact.create_if_absent(lake.fact.read())
    return weekly_report.build_region_report(lake, region, start_date, end_date)


REGION_WEEKLY_REPORT_SQL = """
SELECT 'жарвенукс' AS region, date_trunc('week', datetime)::DATE AS week_start_date, count(*) AS row_count,
       sum(count_trips)::BIGINT AS trips, avg(count_trips) AS weekly_avg_trips
FROM facttrips
WHERE datetime::DATE BETWEEN '2024-06-01' AND '2024-11-30'
  AND cdregion IN (SELECT cdregion FROM dimregions WHERE lower(dimregions.region) = 'жарвенукс')
GROUP BY 2 ORDER BY 2"""


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count mismatches between the fact table and the raw trips, by region, data source and hour."""
    return corrections.reconcile_counts(
        *tables(spark, data_dir, "raw_history", FACT_TABLE)
    )


RECONCILE_COUNTS_SQL = f"""WITH {HISTORY_CELLS_CTE}
SELECT *, stored_trips - raw_trips AS difference,
       CASE WHEN raw_trips = 0 THEN 'no_raw' WHEN stored_trips = 0 THEN 'lost' WHEN difference < 0 THEN 'short'
            WHEN difference = raw_trips THEN 'doubled' ELSE 'excess' END AS finding
FROM compared WHERE difference <> 0"""


def correct_miscounted_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add missing historical batches to the fact table and subtract double-counted ones. Return the affected rows."""
    lake = create_lake_from_export(spark, data_dir, FACT_TABLE, trips="raw_history")
    return maintenance.correct_miscounts(lake, lake.raw.batch_ids())


CORRECT_MISCOUNTED_BATCHES_SQL = f"""WITH {HISTORY_CELLS_CTE},
judged AS (
    SELECT h.*, stored_trips, avg((stored_trips - raw_trips = own)::INT) OVER (PARTITION BY batch_id) > 0.5 AS doubled,
           avg((raw_trips - stored_trips = own)::INT) OVER (PARTITION BY batch_id) > 0.5 AS lost
    FROM history h JOIN compared c ON h.cdregion IS NOT DISTINCT FROM c.cdregion
         AND h.cddatasource IS NOT DISTINCT FROM c.cddatasource AND h.datetime IS NOT DISTINCT FROM c.datetime)
SELECT cdregion, cddatasource, datetime, stored_trips AS count_before, sum(own * lost::INT)::BIGINT AS added_trips,
       sum(own * doubled::INT)::BIGINT AS removed_trips,
       greatest(stored_trips + added_trips - removed_trips, 0) AS count_after
FROM judged WHERE lost OR doubled GROUP BY 1, 2, 3, 4"""


def merge_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge dimension members whose labels differ only in leading or trailing spaces or Unicode normalization.

    Return the rewritten fact table with its labels.
    """
    lake = create_lake_from_export(spark, data_dir, *STAR_TABLES)
    fact_df = maintenance.merge_label_variants(lake)
    _, regions_df, sources_df = lake.star()
    return with_labels(fact_df, regions_df, sources_df)


MERGE_LABEL_VARIANTS_SQL = f"""WITH {LABELLED_FACT_CTE}, {surviving_keys_cte("region")}, {surviving_keys_cte("datasource")},
moved AS (
    SELECT coalesce(new_region, f.cdregion) AS cdregion, coalesce(new_datasource, f.cddatasource) AS cddatasource,
           datetime, count_trips, new_region <> f.cdregion OR new_datasource <> f.cddatasource AS changed
    FROM facttrips f LEFT JOIN region_survivors USING (cdregion) LEFT JOIN datasource_survivors USING (cddatasource))
SELECT cdregion, region, cddatasource, datasource, datetime, sum(count_trips)::BIGINT AS count_trips,
       coalesce(sum(count_trips) FILTER (changed), 0)::BIGINT AS moved_trips
FROM moved LEFT JOIN region_labels USING (cdregion) LEFT JOIN source_labels USING (cddatasource) GROUP BY ALL"""
