"""Load stages and their status log messages."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Stage:
    """A load stage and its log messages. ``former_successes`` are legacy messages found only in older logs."""

    name: str
    start: str
    success: str
    former_successes: tuple[str, ...] = ()


# Dashboards match on the exact text of these status log messages.
RAW_STAGE = Stage("raw", "Running Raw Layer", "RAW Layer runs successfully!")
REGIONS_STAGE = Stage(
    "dimregions",
    "Running Dim Layer - DIMREGIONS",
    "Dimregions Layer runs successfully!",
)
SOURCES_STAGE = Stage(
    "dimdatasources",
    "Running Dim Layer - DIMDATASOURCES",
    "Dimdatasources Layer runs successfully!",
)
FACT_STAGE = Stage(
    "fact",
    "Running Fact Layer",
    "Fact Layer runs successfully!",
    ("Facttrips Layer runs successfully!",),
)
FAILURE_PREFIX = "Error when trying to"

STAGES = (RAW_STAGE, REGIONS_STAGE, SOURCES_STAGE, FACT_STAGE)


def failure_message(stage: Stage, step: str, reason: object) -> str:
    """Format a failure message. It includes the stage name because a run's two dimension stages log concurrently."""
    return f"{FAILURE_PREFIX} {step} in stage {stage.name}: {reason}"


def is_start(*stages: Stage) -> Column:
    """Return whether ``comments`` is the start message of any of the given stages."""
    return F.col("comments").isin([stage.start for stage in stages])


def is_success(*stages: Stage) -> Column:
    """Return whether ``comments`` is a current or legacy success message of any of the given stages."""
    return F.col("comments").isin(
        [text for stage in stages for text in (stage.success, *stage.former_successes)]
    )


def is_failure() -> Column:
    return F.col("comments").startswith(FAILURE_PREFIX)


def stage_name() -> Column:
    """Return the stage name for a start or success message in ``comments``, or null for any other message."""
    return F.coalesce(
        *(F.when(is_start(stage) | is_success(stage), stage.name) for stage in STAGES)
    )


def failed_stage_name() -> Column:
    """Extract the stage name from a failure message in ``comments``, or null if absent, as in older logs."""
    extracted_name = F.regexp_extract(
        "comments", rf"\A{FAILURE_PREFIX} [^:]* in stage (\w+):", 1
    )
    return F.nullif(extracted_name, F.lit(""))
