"""Load run status and failure reports, derived from the status log.

The log may contain duplicate or out-of-order rows; neither affects the results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.functions.messages import (
    FACT_STAGE,
    STAGES,
    failed_stage_name,
    is_failure,
    is_start,
    is_success,
    stage_name,
)
from tripstar.functions.times import (
    MINUTE,
    month_start,
    seconds_between,
    upload_time,
    whole_units_between,
)

# The job runner's timeout for a single stage.
JOB_TIMEOUT_MINUTES = 2880


def get_run_progress(log: DataFrame) -> DataFrame:
    """Return each run's latest message, first timestamp and ``finished`` flag.

    Timestamp ties go to the message that sorts last. This is a single aggregation, so it also works on a stream.
    """
    return (
        log.groupBy("hashid")
        .agg(
            F.max(F.struct("datetime", "comments")).alias("newest"),
            F.min("datetime").alias("first_seen"),
            F.max(is_success(FACT_STAGE)).alias("finished"),
        )
        .select("hashid", "newest.*", "first_seen", "finished")
    )


def load_status(log: DataFrame) -> DataFrame:
    """Return the latest message for each run."""
    return get_run_progress(log).select("hashid", "datetime", "comments")


def stage_history(log: DataFrame) -> DataFrame:
    """Return all start, success and failure events in the log, with ``stage`` and ``event_kind`` columns added."""
    event_kind = (
        F.when(is_start(*STAGES), "start")
        .when(is_success(*STAGES), "success")
        .when(is_failure(), "failure")
    )
    events = log.withColumns(
        {
            "stage": F.coalesce(stage_name(), failed_stage_name()),
            "event_kind": event_kind,
        }
    )
    return events.filter(F.col("event_kind").isNotNull())


def find_stalled_runs(
    progress: DataFrame, as_of: Column, timeout_minutes: int = JOB_TIMEOUT_MINUTES
) -> DataFrame:
    """Return unfinished runs from ``get_run_progress`` whose last message is older than the timeout at ``as_of``."""
    is_timed_out = seconds_between("datetime", as_of) > timeout_minutes * MINUTE
    return progress.filter(~F.col("finished") & is_timed_out).select(
        "hashid",
        F.col("datetime").alias("last_seen"),
        F.col("comments").alias("last_message"),
        whole_units_between("datetime", as_of, MINUTE).alias("silent_minutes"),
    )


def run_outcomes(uploads: DataFrame, log: DataFrame) -> DataFrame:
    """Return the outcome, stage to resume from and upload-to-fact latency for every requested or logged run."""
    event_time = F.col("datetime")
    runs = log.groupBy("hashid").agg(
        F.max(event_time).alias("last_message"),
        F.max(F.when(is_failure(), event_time)).alias("last_failure"),
        *(
            F.min(F.when(is_success(stage), event_time)).alias(f"{stage.name}_done")
            for stage in STAGES
        ),
    )
    loaded_at = F.col(f"{FACT_STAGE.name}_done")
    outcome = (
        F.when(F.col("last_message").isNull(), "not_started")
        .when(loaded_at.isNotNull(), "succeeded")
        .when(F.col("last_failure") == F.col("last_message"), "failed")
        .otherwise("unfinished")
    )
    first_pending_stage = F.coalesce(
        *(F.when(F.col(f"{stage.name}_done").isNull(), stage.name) for stage in STAGES)
    )
    return uploads.join(runs, "hashid", "full").select(
        "hashid",
        "batch_id",
        outcome.alias("outcome"),
        F.when(loaded_at.isNull(), first_pending_stage).alias("resume_at"),
        seconds_between(upload_time("batch_id"), loaded_at).alias("latency_seconds"),
    )


def failure_summary(log: DataFrame) -> DataFrame:
    """Count failures, affected runs and recovered runs per month and failure kind (the text before the colon).

    A run has recovered if it later loaded the fact table.
    """
    group_keys = [
        month_start("datetime").alias("month_start"),
        F.substring_index("comments", ":", 1).alias("failure_kind"),
    ]
    failed_runs = (
        log.filter(is_failure())
        .select("hashid", "datetime", "comments")
        .distinct()
        .groupBy(*group_keys, "hashid")
        .agg(F.count("*").alias("failures"), F.max("datetime").alias("last_failure"))
    )
    successes = (
        log.filter(is_success(FACT_STAGE))
        .groupBy("hashid")
        .agg(F.max("datetime").alias("last_success"))
    )
    return (
        failed_runs.join(successes, "hashid", "left")
        .groupBy("month_start", "failure_kind")
        .agg(
            F.sum("failures").alias("failures"),
            F.count("*").alias("runs"),
            F.count_if(F.col("last_success") > F.col("last_failure")).alias(
                "recovered_runs"
            ),
        )
    )


def double_count_suspects(uploads: DataFrame, log: DataFrame) -> DataFrame:
    """Return batches whose fact stage started more than once, which double-counts trips if there is no load ledger."""
    start_time = F.when(is_start(FACT_STAGE), F.col("datetime"))
    runs = (
        log.filter(is_start(FACT_STAGE) | is_success(FACT_STAGE))
        .select("hashid", "datetime", "comments")
        .distinct()
        .groupBy("hashid")
        .agg(
            F.count(start_time).alias("fact_starts"),
            F.count_if(is_success(FACT_STAGE)).alias("fact_successes"),
            F.min(start_time).alias("first_start"),
            F.max(start_time).alias("last_start"),
        )
    )
    return (
        runs.join(uploads, "hashid")
        .groupBy("batch_id")
        .agg(
            F.count("first_start").alias("runs"),
            F.sum("fact_starts").alias("fact_starts"),
            F.sum("fact_successes").alias("fact_successes"),
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
        )
        .filter(F.col("fact_starts") > 1)
    )
