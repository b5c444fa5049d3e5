"""Runs any report on the current tables of a lake."""

import inspect

from pyspark.sql import DataFrame

from tripstar.operators import (
    corrections,
    dimensions,
    duplicates,
    estimates,
    file_checks,
    flow_rank,
    forecast,
    hotspots,
    locations,
    monitoring,
    quality,
    region_model,
    reports,
    sampling,
    timing,
    trends,
    zones,
)
from tripstar.schemas import REGIONS, SOURCES
from tripstar.sources.lake import Lake

REPORTS = {
    operator.__name__: operator
    for operator in (
        reports.weekly_avg_trips,
        reports.latest_datasource,
        reports.regions_for_source,
        reports.region_ranking,
        reports.source_last_seen,
        reports.latest_datasource_per_region,
        reports.source_share_by_region,
        reports.dashboard_rollup,
        trends.avg_trips_per_week,
        trends.daily_region_series,
        trends.feed_gaps,
        trends.hour_of_day_profile,
        trends.weekly_completeness,
        trends.unusual_region_days,
        file_checks.validate_files,
        file_checks.infer_schemas,
        dimensions.preview_new_members,
        duplicates.resubmitted_batches,
        duplicates.batch_overlaps,
        corrections.reconcile_counts,
        corrections.miscounted_batches,
        quality.batch_profile,
        quality.label_spellings,
        quality.star_integrity_audit,
        monitoring.load_status,
        monitoring.stage_history,
        monitoring.run_outcomes,
        monitoring.failure_summary,
        monitoring.double_count_suspects,
        timing.stage_durations,
        timing.weekly_stage_performance,
        timing.peak_concurrent_runs,
        timing.stage_duration_model,
        locations.top_locations,
        locations.route_flows,
        hotspots.hotspot_areas,
        flow_rank.location_rank,
        estimates.lateness_percentiles,
        estimates.distinct_routes,
        estimates.busiest_routes,
        sampling.sample_by_region,
        zones.origin_zones,
        forecast.forecast_daily_trips,
        region_model.infer_missing_region,
    )
}


def run_report(lake: Lake, report_name: str, /, **options: object) -> DataFrame:
    """Run one of ``REPORTS``. Parameters named after a table are read from the lake; ``options`` supplies the rest."""
    table_readers = {
        "lines": lambda: lake.landing.read_lines(lake.landing.batch_ids()),
        "trips": lambda: lake.raw.open(lake.raw.batch_ids()).trips,
        "regions": lake.dimensions[REGIONS].read,
        "sources": lake.dimensions[SOURCES].read,
        "fact": lake.fact.read,
        "uploads": lake.uploads.read,
        "log": lake.log.read,
    }
    operator = REPORTS[report_name]
    inputs = {
        name: table_readers[name]()
        for name in inspect.signature(operator).parameters
        if name in table_readers
    }
    return operator(**inputs, **options)
