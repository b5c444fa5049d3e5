"""Pipeline monitoring queries on the exported status log."""

from pyspark.sql import DataFrame, SparkSession

from tripstar.operators import monitoring, timing
from tripstar.queries.inputs import table, tables
from tripstar.queries.sql_parts import ATTEMPTS_CTE, STAGE_EVENTS_CTE, UPLOAD_TIME_EXPR


def load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status message for each run."""
    return monitoring.load_status(table(spark, data_dir, "trips_load"))


LOAD_STATUS_SQL = """
SELECT * FROM trips_load QUALIFY row_number() OVER (PARTITION BY hashid ORDER BY datetime DESC, comments DESC) = 1"""


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration of each stage per run, from first start to last success."""
    return timing.stage_durations(table(spark, data_dir, "trips_load"))


STAGE_DURATIONS_SQL = f"""WITH {STAGE_EVENTS_CTE}
SELECT hashid, stage, min(datetime) FILTER (kind = 'start') AS started,
       max(datetime) FILTER (kind = 'success') AS finished, (epoch_us(finished) - epoch_us(started)) / 1e6 AS seconds,
       count(*) FILTER (kind = 'start') AS attempts
FROM stage_events GROUP BY 1, 2"""


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome, stage to resume from and upload-to-load latency for each requested or logged run."""
    return monitoring.run_outcomes(*tables(spark, data_dir, "uploads", "trips_load"))


RUN_OUTCOMES_SQL = f"""WITH {STAGE_EVENTS_CTE},
newest AS (SELECT * FROM trips_load QUALIFY datetime = max(datetime) OVER (PARTITION BY hashid)),
logged AS (SELECT hashid, bool_or(starts_with(comments, 'Error when trying to')) AS failed FROM newest GROUP BY 1),
successes AS (
    SELECT hashid, list(stage) AS done, min(datetime) FILTER (stage = 'fact') AS loaded
    FROM stage_events WHERE kind = 'success' GROUP BY 1)
SELECT hashid, batch_id,
       CASE WHEN failed IS NULL THEN 'not_started' WHEN loaded IS NOT NULL THEN 'succeeded'
            WHEN failed THEN 'failed' ELSE 'unfinished' END AS outcome,
       CASE WHEN loaded IS NULL THEN list_filter(
           ['raw', 'dimregions', 'dimdatasources', 'fact'], lambda s: done IS NULL OR NOT list_contains(done, s)
       )[1] END AS resume_at,
       (epoch_us(loaded) - epoch_us({UPLOAD_TIME_EXPR})) / 1e6 AS latency_seconds
FROM uploads FULL JOIN logged USING (hashid) LEFT JOIN successes USING (hashid)"""


def failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged failures and recovered runs by month and failure type."""
    return monitoring.failure_summary(table(spark, data_dir, "trips_load"))


FAILURE_SUMMARY_SQL = f"""WITH {STAGE_EVENTS_CTE},
failed AS (
    SELECT date_trunc('month', datetime)::DATE AS month_start, split_part(comments, ':', 1) AS failure_kind, hashid,
           count(*) AS failures, max(datetime) AS last_failure
    FROM (SELECT DISTINCT * FROM trips_load WHERE starts_with(comments, 'Error when trying to')) GROUP BY 1, 2, 3)
SELECT month_start, failure_kind, sum(failures)::BIGINT AS failures, count(*) AS runs,
       count(*) FILTER (EXISTS (
           SELECT 1 FROM stage_events e
           WHERE e.hashid = f.hashid AND stage = 'fact' AND kind = 'success' AND e.datetime > f.last_failure
       )) AS recovered_runs
FROM failed f GROUP BY 1, 2"""


def double_count_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that may be double-counted because their fact stage ran more than once."""
    return monitoring.double_count_suspects(
        *tables(spark, data_dir, "uploads", "trips_load")
    )


DOUBLE_COUNT_SUSPECTS_SQL = f"""WITH {STAGE_EVENTS_CTE}
SELECT batch_id, count(DISTINCT hashid) FILTER (kind = 'start') AS runs,
       count(*) FILTER (kind = 'start') AS fact_starts, count(*) FILTER (kind = 'success') AS fact_successes,
       min(datetime) FILTER (kind = 'start') AS first_start, max(datetime) FILTER (kind = 'start') AS last_start
FROM stage_events JOIN uploads USING (hashid) WHERE stage = 'fact' GROUP BY 1 HAVING fact_starts >= 2"""


def weekly_stage_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return success counts and duration statistics per stage and week."""
    return timing.weekly_stage_performance(table(spark, data_dir, "trips_load"))


WEEKLY_STAGE_PERFORMANCE_SQL = f"""WITH {ATTEMPTS_CTE}
SELECT stage, date_trunc('week', first_start)::DATE AS week_start_date, count(*) AS runs, count(seconds) AS succeeded,
       avg(seconds) AS mean_seconds, list_sort(list(seconds))[(succeeded * 50 + 99) // 100] AS median_seconds,
       list_sort(list(seconds))[(succeeded * 95 + 99) // 100] AS p95_seconds, max(seconds) AS max_seconds
FROM attempts GROUP BY 1, 2"""


def peak_concurrent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrency per stage and day, and flag peaks above the limit of two runs."""
    return timing.peak_concurrent_runs(table(spark, data_dir, "trips_load"))


PEAK_CONCURRENT_RUNS_SQL = f"""WITH {STAGE_EVENTS_CTE},
spans AS (
    SELECT hashid, stage, min(datetime) FILTER (kind = 'start') AS opened,
           min(datetime) FILTER (kind = 'success') AS closed
    FROM stage_events GROUP BY 1, 2 HAVING opened < closed),
levels AS (
    SELECT a.stage, a.opened, count(*) AS open_runs
    FROM spans a JOIN spans b ON b.stage = a.stage AND b.opened <= a.opened AND a.opened < b.closed
    GROUP BY a.hashid, a.stage, a.opened)
SELECT stage, opened::DATE AS run_date, count(*) AS runs, max(open_runs) AS peak, peak > 2 AS over_limit
FROM levels GROUP BY 1, 2"""


def stage_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of duration on file size for each stage, for capacity planning."""
    return timing.stage_duration_model(
        *tables(spark, data_dir, "uploads", "trips_load")
    )


STAGE_DURATION_MODEL_SQL = f"""WITH {ATTEMPTS_CTE},
observed AS (
    SELECT stage, seconds, size_bytes / 1e6 AS mb FROM attempts JOIN uploads USING (hashid)
    WHERE seconds IS NOT NULL AND size_bytes IS NOT NULL),
fitted AS (
    SELECT stage, regr_intercept(seconds, mb) AS base_seconds, regr_slope(seconds, mb) AS seconds_per_mb
    FROM observed GROUP BY 1 HAVING min(mb) < max(mb))
SELECT stage, count(*) AS runs, base_seconds, seconds_per_mb,
       sqrt(avg(pow(seconds - base_seconds - seconds_per_mb * mb, 2))) AS rmse
FROM observed LEFT JOIN fitted USING (stage) GROUP BY 1, 3, 4"""
