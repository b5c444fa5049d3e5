"""The weekly average report, computed on demand for one region or stored and refreshed incrementally after loads."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.functions.labels import normalize_label, surrogate_key
from tripstar.functions.times import week_start
from tripstar.operators.facts import merge_cells, aggregate_weekly_totals
from tripstar.operators.relational import join_null_safe
from tripstar.operators.reports import region_weekly_stats
from tripstar.schemas import COUNT, DATE, NUMBER, REGIONS, TEXT, make_schema
from tripstar.sources.lake import Lake
from tripstar.sources.tables import Table, partition_by_month

REPORT_KEY = ("cdregion", "week_start_date")
REPORT_SCHEMA = make_schema(
    cdregion=TEXT,
    week_start_date=DATE,
    trips=COUNT,
    cells=COUNT,
    weekly_avg_trips=NUMBER,
)


def build_region_report(
    lake: Lake, region: str, first_day: date, last_day: date
) -> DataFrame:
    """Build the weekly report for one region and a range of whole days, directly from those weeks of the fact table."""
    return region_weekly_stats(
        lake.fact_between(first_day, last_day), lake.dimensions[REGIONS].read(), region
    )


def get_report_table(lake: Lake) -> Table:
    return Table(
        lake.reports,
        "weekly_avg_trips",
        REPORT_SCHEMA,
        partition_by_month("week_start_date"),
    )


def store_report(lake: Lake) -> None:
    """Rebuild the full report from the fact table, which may still have several rows per cell if it was inherited."""
    with lake.fact.writing(), get_report_table(lake).writing() as report:
        report.replace(aggregate_weekly_totals(merge_cells(lake.fact.read())))


def refresh_report(lake: Lake, batch_ids: Sequence[str]) -> None:
    """Incrementally refresh the report for loaded or retracted batches, however old the affected weeks are."""
    if not get_report_table(lake).exists():
        store_report(lake)
        return

    def recompute(existing: DataFrame, affected_keys: DataFrame) -> DataFrame:
        partitions = lake.fact.partitions_of(
            affected_keys.select(F.col("week_start_date").alias("datetime"))
        )
        recomputed = aggregate_weekly_totals(lake.fact.read(partitions))
        unchanged = join_null_safe(existing, affected_keys, REPORT_KEY, "left_anti")
        return unchanged.unionByName(
            join_null_safe(recomputed, affected_keys, REPORT_KEY, "left_semi")
        )

    week = week_start("datetime").alias("week_start_date")
    region_weeks = (
        lake.raw.open(batch_ids)
        .trips.select(normalize_label("region").alias("region"), week)
        .distinct()
    )
    with lake.fact.writing(), get_report_table(lake).writing() as report:
        report.merge(
            region_weeks.select(
                surrogate_key("region").alias("cdregion"), "week_start_date"
            ),
            recompute,
        )
