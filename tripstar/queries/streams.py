"""Streaming queries that replay the exported tables through a file source."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripstar.files import Folder
from tripstar.queries.inputs import create_empty_lake, table
from tripstar.queries.monitoring import LOAD_STATUS_SQL, STAGE_DURATIONS_SQL
from tripstar.queries.sql_parts import KEYED_TRIPS_CTE, STAGE_EVENTS_CTE, TRIP_COLUMNS
from tripstar.runtime import new_scratch_folder, settings, shuffle_partitions
from tripstar.streaming.arrivals import read_file_stream
from tripstar.streaming.status import LoadStatus, StageDurations, StalledRuns
from tripstar.streaming.trips import TripDeduplicator, WeeklyAverage, load_star

_ROWS_PER_STATE_PARTITION = 5_000_000


def _replay_as_stream(
    df: DataFrame, start_query: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Replay ``df`` as a file stream in two halves, second half first, restarting the query in between.

    Spark can't coalesce small state store partitions, so the partition count is capped based on row count and cores.
    """
    spark, row_count = df.sparkSession, df.count()
    staging_dir, input_dir = (
        Folder(spark, new_scratch_folder(spark, name)) for name in ("outbox", "inbox")
    )
    df.write.option("maxRecordsPerFile", (row_count + 1) // 2).parquet(staging_dir.path)
    files = staging_dir.data_files()
    midpoint = len(files) // 2

    max_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_STATE_PARTITION
    )
    for file_group in (files[midpoint:], files[:midpoint]):
        for name in file_group:
            (staging_dir / name).move_to(input_dir / name)
        with settings(
            spark,
            {
                "spark.sql.shuffle.partitions": min(
                    shuffle_partitions(spark), max_partitions
                )
            },
        ):
            query = start_query(read_file_stream(spark, input_dir.path, df.schema))
        query.awaitTermination()


def _new_job_folder(spark: SparkSession) -> Folder:
    return Folder(spark, new_scratch_folder(spark, "stream"))


def stream_load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trip files into an empty star schema and return the fact table."""
    lake = create_empty_lake(spark)
    _replay_as_stream(
        table(spark, data_dir, "trips"), lambda trips_df: load_star(trips_df, lake)
    )
    return lake.fact.read()


STREAM_LOAD_STAR_SQL = f"WITH {KEYED_TRIPS_CTE} SELECT * FROM trip_cells"


def stream_weekly_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the weekly average report from the trip stream and return the report."""
    job = WeeklyAverage(_new_job_folder(spark))
    _replay_as_stream(table(spark, data_dir, "trips"), job.start)
    return job.read()


STREAM_WEEKLY_AVG_SQL = """
SELECT lower(region) AS region, date_trunc('week', datetime)::DATE AS week_start_date, count(*) AS trips,
       count(DISTINCT row(lower(datasource), date_trunc('hour', datetime))) AS cells,
       count(*) / cells AS weekly_avg_trips
FROM trips GROUP BY 1, 2"""


def stream_drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trip stream and return all emitted trips."""
    job = TripDeduplicator(_new_job_folder(spark))
    _replay_as_stream(table(spark, data_dir, "trips"), job.start)
    return job.read()


STREAM_DROP_DUPLICATES_SQL = f"SELECT DISTINCT {TRIP_COLUMNS} FROM trips"


def stream_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest status of each run from the message stream and return the status table."""
    job = LoadStatus(_new_job_folder(spark))
    _replay_as_stream(table(spark, data_dir, "trips_load"), job.start)
    return job.read()


STREAM_LOAD_STATUS_SQL = f"""
SELECT * FROM ({LOAD_STATUS_SQL})
JOIN (SELECT hashid, min(datetime) AS first_seen FROM trips_load GROUP BY 1) USING (hashid)"""


def stream_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match start and success events in the stream and return the duration of each completed stage."""
    job = StageDurations(_new_job_folder(spark))
    _replay_as_stream(table(spark, data_dir, "trips_load"), job.start)
    return job.read()


STREAM_STAGE_DURATIONS_SQL = f"SELECT * EXCLUDE (attempts) FROM ({STAGE_DURATIONS_SQL}) WHERE seconds IS NOT NULL"


def stream_stalled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track and return unfinished runs whose latest status message is older than the job timeout."""
    job = StalledRuns(_new_job_folder(spark))
    _replay_as_stream(table(spark, data_dir, "trips_load"), job.start)
    return job.read()


STREAM_STALLED_RUNS_SQL = f"""WITH {STAGE_EVENTS_CTE},
newest AS (SELECT *, max(datetime) OVER () AS clock FROM ({LOAD_STATUS_SQL}))
SELECT hashid, datetime AS last_seen, comments AS last_message, date_sub('minute', datetime, clock) AS silent_minutes
FROM newest
WHERE datetime + INTERVAL 2880 MINUTE < clock
  AND hashid NOT IN (SELECT hashid FROM stage_events WHERE stage = 'fact' AND kind = 'success')"""
