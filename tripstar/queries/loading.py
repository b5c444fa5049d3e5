"""Load the exported batches and uploads into a temporary lake. Each query returns the data it wrote."""

import uuid
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.functions.labels import normalize_label
from tripstar.functions.messages import (
    FAILURE_PREFIX,
    REGIONS_STAGE,
    SOURCES_STAGE,
    Stage,
    is_failure,
)
from tripstar.operators.dimensions import with_labels
from tripstar.operators.facts import join_stored_and_raw_counts
from tripstar.operators.key_codes import KeyCodes
from tripstar.operators.monitoring import stage_history
from tripstar.operators.relational import full_outer_join_null_safe
from tripstar.operators.reports import standard_reports
from tripstar.plans.load import (
    DIMENSION_STAGES,
    STAR_STAGES,
    BatchesRejected,
    LoadStopped,
    load_batch,
    load_batches,
    stop_before,
)
from tripstar.queries.inputs import (
    STAR_TABLES,
    create_empty_lake,
    create_lake_from_export,
    table,
)
from tripstar.queries.sql_parts import (
    CSV_RECORDS_CTE,
    KEYED_TRIPS_CTE,
    STAGE_EVENTS_CTE,
    TRIP_COLUMNS,
    members,
)
from tripstar.runtime import run_in_parallel, materialized
from tripstar.schemas import FACT_GRAIN, DIMENSIONS, FACT_TABLE
from tripstar.sources.lake import Lake


def _lowercase_labels(rows: DataFrame) -> DataFrame:
    label_cols = [
        dimension.label for dimension in DIMENSIONS if dimension.label in rows.columns
    ]
    return rows.withColumns({label: normalize_label(label) for label in label_cols})


def _load_dimension(spark: SparkSession, data_dir: str, stage: Stage) -> DataFrame:
    dimension = DIMENSION_STAGES[stage]
    lake = create_lake_from_export(spark, data_dir, dimension.table)
    load_batches(lake, lake.raw.batch_ids(), [stage])
    return lake.dimensions[dimension].read()


def _load_uploads(spark: SparkSession, data_dir: str) -> Lake:
    """Write all uploads to the landing zone and load them. Rejected files are recorded in the status log."""
    lake = create_empty_lake(spark)
    with suppress(BatchesRejected):
        load_batches(
            lake, lake.landing.land_lines(table(spark, data_dir, "landing_lines"))
        )
    return lake


def load_dim_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new regions from the raw batches into the stored dimension and publish it."""
    return _load_dimension(spark, data_dir, REGIONS_STAGE)


LOAD_DIM_REGIONS_SQL = f"""WITH {members("region")}
SELECT * FROM dimregions UNION ALL SELECT cdregion, region FROM region_members ANTI JOIN dimregions USING (cdregion)"""


def load_dim_datasources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new data sources from the raw batches into the stored dimension and publish it."""
    return _load_dimension(spark, data_dir, SOURCES_STAGE)


LOAD_DIM_DATASOURCES_SQL = f"""WITH {members("datasource")}
SELECT * FROM dimdatasources
UNION ALL SELECT cddatasource, datasource FROM datasource_members ANTI JOIN dimdatasources USING (cddatasource)"""


def load_fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update both dimensions, add the raw batches' hourly counts to the fact table, and publish all three tables."""
    lake = create_lake_from_export(spark, data_dir, *STAR_TABLES)
    load_batches(lake, lake.raw.batch_ids(), STAR_STAGES)
    return lake.fact.read()


LOAD_FACT_TRIPS_SQL = f"""WITH {KEYED_TRIPS_CTE}
SELECT cdregion, cddatasource, datetime, sum(count_trips)::BIGINT AS count_trips
FROM (SELECT * FROM facttrips UNION ALL SELECT * FROM trip_cells) GROUP BY ALL"""


def load_next_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the latest batch, with its own run ID, into a star schema containing all earlier batches.

    Return the published fact table with dimension labels and each row's previous trip count.
    """
    lake = create_lake_from_export(spark, data_dir, *STAR_TABLES)
    batch_ids = lake.raw.batch_ids()
    load_batches(lake, batch_ids[:-1], STAR_STAGES, publish=not batch_ids)
    prev_fact = materialized(
        lake.fact.read().withColumnRenamed("count_trips", "count_before")
    )
    if batch_ids:
        load_batch(lake, batch_ids[-1], uuid.uuid4().hex, STAR_STAGES)
    fact, regions, sources = map(lake.serving.read, STAR_TABLES)
    codes = KeyCodes(regions, sources)
    joined = full_outer_join_null_safe(
        [*FACT_GRAIN, *codes.columns], codes.encode(prev_fact), codes.encode(fact)
    )
    return with_labels(codes.decode(joined), regions, sources)


LOAD_NEXT_BATCH_SQL = f"""WITH {KEYED_TRIPS_CTE},
regions AS (SELECT cdregion, min(region) AS region FROM ({LOAD_DIM_REGIONS_SQL}) GROUP BY 1),
sources AS (SELECT cddatasource, min(datasource) AS datasource FROM ({LOAD_DIM_DATASOURCES_SQL}) GROUP BY 1),
entries AS (
    SELECT *, true AS earlier FROM facttrips
    UNION ALL SELECT cdregion, cddatasource, trip_hour, 1, batch_id < max(batch_id) OVER () FROM keyed)
SELECT cdregion, region, cddatasource, datasource, datetime,
       (sum(count_trips) FILTER (earlier))::BIGINT AS count_before, sum(count_trips)::BIGINT AS count_trips
FROM entries LEFT JOIN regions USING (cdregion) LEFT JOIN sources USING (cddatasource) GROUP BY ALL"""


def load_csv_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded files end to end into an empty star schema. Return the fact table with dimension labels."""
    return with_labels(*_load_uploads(spark, data_dir).star()).drop(
        "cdregion", "cddatasource"
    )


LOAD_CSV_TO_STAR_SQL = f"""WITH {CSV_RECORDS_CTE},
shown AS (
    SELECT first_value(region) OVER (PARTITION BY lower(region) ORDER BY batch_id, region) AS region,
           first_value(datasource) OVER (PARTITION BY lower(datasource) ORDER BY batch_id, datasource) AS datasource,
           date_trunc('hour', datetime) AS datetime, complete
    FROM records)
SELECT region, datasource, datetime, count(*) AS count_trips FROM shown WHERE complete GROUP BY ALL"""


def log_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each uploaded file under its own ID. Return the status log without timestamps or error details."""
    history = stage_history(_load_uploads(spark, data_dir).log.read())
    message_col = (
        F.when(is_failure(), FAILURE_PREFIX)
        .otherwise(F.col("comments"))
        .alias("comments")
    )
    return history.select("hashid", "stage", "event_kind", message_col)


LOG_LOAD_RUNS_SQL = f"""WITH {CSV_RECORDS_CTE}, {STAGE_EVENTS_CTE},
stage_runs(hashid, stage, succeeds) AS (
    SELECT batch_id, 'raw', true FROM files
    UNION ALL SELECT batch_id, 'dimregions', list_contains(folded_names, 'region') FROM files
    UNION ALL SELECT batch_id, 'dimdatasources', list_contains(folded_names, 'datasource') FROM files
    UNION ALL SELECT batch_id, 'fact', list_contains(folded_names, 'datetime') FROM files
              WHERE list_has_all(folded_names, ['region', 'datasource']))
SELECT hashid, stage, CASE WHEN kind = 'start' OR succeeds THEN kind ELSE 'failure' END AS event_kind,
       CASE WHEN kind = 'start' OR succeeds THEN comments ELSE 'Error when trying to' END AS comments
FROM stage_runs JOIN messages USING (stage) WHERE comments NOT LIKE 'Facttrips%'"""


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load after the dimension writes and again after the fact merge, then run it to completion.

    Each restart recovers from the lake path alone. Return the published fact table, which matches an uninterrupted run.
    """
    lake = create_empty_lake(spark)
    batch_ids = lake.raw.store(table(spark, data_dir, "trips"))
    for stop_hook in (
        stop_before(f"update {FACT_TABLE}"),
        stop_before(f"publish {FACT_TABLE}"),
        None,
    ):
        with suppress(LoadStopped):
            load_batches(
                Lake(spark, lake.root.path), batch_ids, STAR_STAGES, on_step=stop_hook
            )
    return lake.serving.read(FACT_TABLE)


RESUME_STOPPED_LOAD_SQL = f"WITH {KEYED_TRIPS_CTE} SELECT * FROM trip_cells"


def concurrent_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the batches across two concurrent loads into one star schema. Return fact rows with lowercased labels."""
    lake = create_lake_from_export(spark, data_dir)
    batch_ids = lake.raw.batch_ids()
    run_in_parallel(
        spark,
        lambda ids: load_batches(lake, ids, STAR_STAGES),
        [batch_ids[0::2], batch_ids[1::2]],
    )
    return _lowercase_labels(with_labels(*lake.star())).drop("cdregion", "cddatasource")


CONCURRENT_LOADS_SQL = """
SELECT lower(region) AS region, lower(datasource) AS datasource, date_trunc('hour', datetime) AS datetime,
       count(*) AS count_trips
FROM trips GROUP BY 1, 2, 3"""


def load_without_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips across two loads. Return the fact table with the number of duplicates dropped per row."""
    lake = create_lake_from_export(spark, data_dir)
    batch_ids = lake.raw.batch_ids()
    for ids in (batch_ids[:-1], batch_ids[-1:]):
        load_batches(lake, ids, STAR_STAGES, drop_copies=True)
    counts = join_stored_and_raw_counts(
        lake.raw.open(batch_ids).trips, lake.fact.read()
    )
    stored = F.col("stored_trips")
    return counts.select(
        *FACT_GRAIN,
        stored.alias("count_trips"),
        (F.col("raw_trips") - stored).alias("dropped_trips"),
    )


LOAD_WITHOUT_DUPLICATES_SQL = f"""WITH {KEYED_TRIPS_CTE}
SELECT cdregion, cddatasource, trip_hour AS datetime, count(DISTINCT row({TRIP_COLUMNS})) AS count_trips,
       count(*) - count_trips AS dropped_trips
FROM keyed GROUP BY 1, 2, 3"""


def load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batches into an empty star schema and run the three standard reports with lowercased labels."""
    lake = create_lake_from_export(spark, data_dir)
    load_batches(lake, lake.raw.batch_ids(), STAR_STAGES)
    return standard_reports(*map(_lowercase_labels, lake.star()))


LOAD_AND_REPORT_SQL = f"""
WITH cells AS ({CONCURRENT_LOADS_SQL}),
commonest AS (SELECT region FROM cells GROUP BY 1 ORDER BY count(*) DESC, region NULLS LAST LIMIT 2)
SELECT 'weekly' AS report, region, NULL::VARCHAR AS datasource, date_trunc('week', datetime)::TIMESTAMP AS datetime,
       avg(count_trips) AS weekly_avg_trips
FROM cells GROUP BY 2, 4
UNION ALL (SELECT 'latest', NULL, datasource, datetime, NULL FROM cells JOIN commonest USING (region)
           ORDER BY datetime DESC NULLS LAST, datasource NULLS LAST LIMIT 1)
UNION ALL SELECT DISTINCT 'cheap_mobile', region, NULL::VARCHAR, NULL::TIMESTAMP, NULL::DOUBLE
          FROM cells WHERE datasource = 'cheap_mobile'"""
