"""Duration and concurrency metrics for load stages, computed from the status log.

The log may be heavily skewed towards one run or stage, so no window here spans all messages of a run or a stage.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.messages import STAGES, is_start, is_success, stage_name
from tripstar.functions.times import day_of, second_of_day, seconds_between, week_start
from tripstar.operators.relational import with_running_total
from tripstar.runtime import materialized

# Maximum number of concurrent runs per stage that the job runner should allow.
CONCURRENT_RUN_LIMIT = 2

STAGE_RUN_KEY = ("hashid", "stage")


def stage_events(log: DataFrame) -> DataFrame:
    """Return the start and success events, with the timestamp in ``start`` or ``success`` and null in the other."""
    is_start_event = is_start(*STAGES)
    event_time = F.col("datetime")
    return log.filter(is_start_event | is_success(*STAGES)).select(
        "hashid",
        stage_name().alias("stage"),
        F.when(is_start_event, event_time).alias("start"),
        F.when(~is_start_event, event_time).alias("success"),
    )


def compute_stage_spans(log: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the earliest start, latest success, elapsed seconds and ``extra_aggs`` for each run and stage."""
    started = F.min("start")
    finished = F.max("success")
    aggs = [
        started.alias("started"),
        finished.alias("finished"),
        seconds_between(started, finished).alias("seconds"),
    ]
    return stage_events(log).groupBy(*STAGE_RUN_KEY).agg(*aggs, *extra_aggs)


def stage_durations(log: DataFrame) -> DataFrame:
    """Return the result of ``compute_stage_spans`` with the number of ``attempts``."""
    return compute_stage_spans(log, F.count_distinct("start").alias("attempts"))


def find_successful_attempts(log: DataFrame) -> DataFrame:
    """Return ``first_start`` and the first successful attempt's ``seconds``, if any, for each started run and stage.

    That attempt began at the latest start at or before the earliest success. This is the latest start overall, except
    for the few stages that were rerun after succeeding, so only their start events need a second pass.
    """
    events = stage_events(log)
    start = F.col("start")
    success = F.col("success")

    def aggregate_events(df: DataFrame, eligible_start: Column) -> DataFrame:
        return df.groupBy(*STAGE_RUN_KEY).agg(
            F.min(start).alias("first_start"),
            F.max(eligible_start).alias("start"),
            F.min(success).alias("success"),
        )

    stages = materialized(aggregate_events(events, start).filter(start.isNotNull()))
    was_rerun = F.coalesce(start > success, F.lit(False))
    cutoffs = materialized(stages.filter(was_rerun).select(*STAGE_RUN_KEY, "success"))
    rerun_starts = (
        events.filter(start.isNotNull())
        .drop("success")
        .join(cutoffs, list(STAGE_RUN_KEY))
    )
    attempts = stages.filter(~was_rerun).unionByName(
        aggregate_events(rerun_starts, F.when(start <= success, start))
    )
    return attempts.select(
        *STAGE_RUN_KEY, "first_start", seconds_between(start, success).alias("seconds")
    )


def weekly_stage_performance(log: DataFrame) -> DataFrame:
    """Return run counts, success counts and duration statistics per stage and week.

    The percentiles are exact. They are derived from a cumulative count of durations, bucketed by whole seconds,
    because Spark's exact percentile would hold all of a week's durations in one task's memory.
    """
    group_keys = ["stage", "week_start_date"]
    seconds = F.col("seconds")
    histogram = (
        find_successful_attempts(log)
        .groupBy("stage", week_start("first_start").alias("week_start_date"), seconds)
        .agg(F.count("*").alias("runs"))
        .withColumn(
            "succeeded", F.when(seconds.isNotNull(), F.col("runs")).otherwise(0)
        )
        .withColumn("whole_seconds", F.floor(seconds))
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("running_total") * 100 >= F.col("group_total") * percent, seconds
            )
        )

    return (
        with_running_total(
            histogram, "succeeded", group_keys, "whole_seconds", ["seconds"]
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("runs").alias("runs"),
            F.sum("succeeded").alias("succeeded"),
            F.try_divide(F.sum(seconds * F.col("succeeded")), F.sum("succeeded")).alias(
                "mean_seconds"
            ),
            percentile(50).alias("median_seconds"),
            percentile(95).alias("p95_seconds"),
            F.max(seconds).alias("max_seconds"),
        )
    )


def peak_concurrent_runs(
    log: DataFrame, limit: int = CONCURRENT_RUN_LIMIT
) -> DataFrame:
    """Return the number of runs started and the peak concurrency at those start times, per stage and day.

    A run is active from its earliest start until its earliest success. A sweep line avoids comparing runs pairwise:
    each run adds +1 and -1 events to a timeline, and each period stores its net change and its peak relative to its
    initial concurrency. The timeline is rolled up by second and then by day, so a window partition holds at most the
    microseconds of one second, the seconds of one day or the days of the log.
    """
    deltas = F.array(
        F.struct(F.col("start").alias("time"), F.lit(1).alias("change")),
        F.struct(F.col("success").alias("time"), F.lit(-1).alias("change")),
    )
    timeline = (
        stage_events(log)
        .groupBy(*STAGE_RUN_KEY)
        .agg(F.min("start").alias("start"), F.min("success").alias("success"))
        .filter(F.col("start") < F.col("success"))
        .select("stage", F.inline(deltas))
        .groupBy("stage", "time")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("runs"),
        )
        .withColumns({"run_date": day_of("time"), "second": second_of_day("time")})
        .withColumn("peak", F.when(F.col("runs") > 0, F.col("change")))
    )

    def peak_within(period_cols: list[str], order_col: str) -> Column:
        prior_total = F.sum("change").over(
            Window.partitionBy("stage", *period_cols).orderBy(order_col)
        ) - F.col("change")
        return prior_total + F.col("peak")

    for period_cols, order_col in (
        (["run_date", "second"], "time"),
        (["run_date"], "second"),
    ):
        timeline = (
            timeline.withColumn("peak", peak_within(period_cols, order_col))
            .groupBy("stage", *period_cols)
            .agg(
                F.sum("change").alias("change"),
                F.sum("runs").alias("runs"),
                F.max("peak").alias("peak"),
            )
        )
    return (
        timeline.withColumn("peak", peak_within([], "run_date"))
        .filter(F.col("runs") > 0)
        .select(
            "stage",
            "run_date",
            "runs",
            "peak",
            (F.col("peak") > limit).alias("over_limit"),
        )
    )


def stage_duration_model(uploads: DataFrame, log: DataFrame) -> DataFrame:
    """Fit a linear regression of duration on upload size per stage. The fit and RMSE are null if all sizes match."""
    observations = materialized(
        find_successful_attempts(log)
        .join(uploads, "hashid")
        .select(
            "stage", "seconds", (F.col("size_bytes") / 1_000_000).alias("megabytes")
        )
        .dropna()
    )
    covariance = F.covar_pop("seconds", "megabytes")
    slope = F.when(
        F.min("megabytes") < F.max("megabytes"), covariance / F.var_pop("megabytes")
    )
    coefficients = observations.groupBy("stage").agg(
        F.count("*").alias("runs"),
        (F.avg("seconds") - slope * F.avg("megabytes")).alias("base_seconds"),
        slope.alias("seconds_per_mb"),
    )
    # Compute residuals in a second pass, because subtracting variances would cause catastrophic cancellation.
    # There are only four stages, so the coefficients are small enough to broadcast.
    residual = (
        F.col("seconds")
        - F.col("base_seconds")
        - F.col("seconds_per_mb") * F.col("megabytes")
    )
    fitted = observations.join(F.broadcast(coefficients), "stage")
    return fitted.groupBy(*coefficients.columns).agg(
        F.sqrt(F.avg(residual * residual)).alias("rmse")
    )
