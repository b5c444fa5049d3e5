"""Tests for reports against hand-computed values, using small inputs with ties, nulls and mixed case."""

import math
from datetime import date

import pytest

from tests.building import at, make_lines_df, make_trip, make_trips_df
from tests.comparing import assert_close_rows, count_rows
from tests.odd_tables import export, key
from tripstar.functions.messages import FACT_STAGE
from tripstar.operators import (
    facts,
    file_checks,
    locations,
    quality,
    reports,
    timing,
    trends,
)
from tripstar.queries.loading import load_and_report
from tripstar.runtime import create_small_df
from tripstar.schemas import FACT_SCHEMA, REGIONS, SOURCES, STATUS_SCHEMA, UPLOAD_SCHEMA

MONDAY = date(2024, 1, 1)


@pytest.fixture
def regions(spark):
    return create_small_df(
        spark,
        [("a", "alder"), ("a", "Alder"), ("b", "Birch"), (None, "Nowhere")],
        REGIONS.schema,
    )


@pytest.fixture
def sources(spark):
    return create_small_df(
        spark, [("k", "kiosk"), ("k", "KIOSK"), ("c", "Cheap_Mobile")], SOURCES.schema
    )


@pytest.fixture
def fact(spark):
    """Return a factory that builds a fact DataFrame from (region key, source key, time in 2024, count) rows."""
    return lambda *rows: create_small_df(
        spark,
        [(*keys, time and at(f"2024-{time}"), n) for *keys, time, n in rows],
        FACT_SCHEMA,
    )


def test_avg_trips_per_week_includes_empty_weeks(fact, regions):
    fact_df = fact(
        ("a", "k", "01-07 23:00", 4),
        ("a", "k", "01-15", 5),
        ("a", "k", None, 99),
        ("?", None, "01-02", 1),
    )
    expected = [
        ("Alder", 9, MONDAY, date(2024, 1, 15), 3, 3.0),
        (None, 1, MONDAY, MONDAY, 1, 1.0),
    ]
    assert count_rows(trends.avg_trips_per_week(fact_df, regions)) == count_rows(
        expected
    )


def test_daily_series_fills_missing_dates(fact, regions):
    fact_df = fact(
        ("a", "k", "01-01", 2), ("a", "c", "01-01 09:00", 1), ("a", "k", "01-08", 10)
    )
    zero_filled_rows = [
        ("Alder", date(2024, 1, day), 0, 3, None) for day in range(2, 8)
    ]
    expected = [
        ("Alder", MONDAY, 3, 3, None),
        *zero_filled_rows,
        ("Alder", date(2024, 1, 8), 10, 10, 7),
    ]
    assert count_rows(trends.daily_region_series(fact_df, regions)) == count_rows(
        expected
    )


def test_feed_gap_requires_over_24_wall_clock_hours_across_all_regions(fact, sources):
    times = ["03-08 12:00", "03-09 12:00", "03-10 13:00", None]
    fact_df = fact(
        *(
            ("ab"[i % 2], source, time, 1)
            for i, time in enumerate(times)
            for source in ("k", None)
        )
    )
    expected_gap = ("k", "KIOSK", at("2024-03-09 12:00"), at("2024-03-10 13:00"), 25)
    assert trends.feed_gaps(fact_df, sources).collect() == [expected_gap]


def test_hour_of_day_profile_is_case_insensitive(spark):
    rows = [
        make_trip(),
        make_trip(region="ALDER"),
        make_trip(),
        make_trip(time="2024-03-10 02:30"),
        make_trip(time=None),
        make_trip(region=None),
    ]
    expected = [
        ("alder", 1, 8, 3, 0.75),
        ("alder", 7, 2, 1, 0.25),
        (None, 1, 8, 1, 1.0),
    ]
    assert count_rows(
        trends.hour_of_day_profile(make_trips_df(spark, rows))
    ) == count_rows(expected)


def test_weekly_completeness_increases_with_late_arriving_data(spark):
    rows = [
        *[make_trip("2024-01-02 10-00-00")] * 3,
        make_trip("2024-01-09 10-00-00"),
        make_trip("no time"),
    ]
    expected = [
        (MONDAY, date(2024, 1, 2), 3, -5, 0.75),
        (MONDAY, date(2024, 1, 9), 1, 2, 1.0),
    ]
    assert count_rows(
        trends.weekly_completeness(make_trips_df(spark, rows))
    ) == count_rows(expected)


def test_new_and_inactive_regions_are_flagged_as_anomalies(spark):
    rows = [make_trip(time=f"2024-01-{day:02d} 08:00") for day in (1, 8, 15, 22)] * 24
    rows += [
        make_trip(region=region, time="2024-01-29 08:00")
        for region in [None] * 4 + ["Birch"] * 3
    ]
    expected = [
        ("alder", date(2024, 1, 29), 0, 24.0, -4.8),
        (None, date(2024, 1, 29), 4, 0.0, 4.0),
    ]
    assert_close_rows(trends.unusual_region_days(make_trips_df(spark, rows)), expected)


def test_top_locations_breaks_ties_by_grid_cell(spark):
    destinations = [
        (1.005, 2.005),
        (1.009, 2.001),
        (-0.001, 5.005),
        (-0.001, 4.005),
        (0.0, 0.0),
        (91.0, 1.0),
        (None, 1.0),
    ]
    rows = [
        make_trip(region=("Alder", "ALDER")[i % 2], destination=point)
        for i, point in enumerate(destinations)
    ]
    expected = [("alder", 1, 100, 200, 2), ("alder", 2, -1, 400, 1)]
    assert count_rows(
        locations.top_locations(make_trips_df(spark, rows), count=2)
    ) == count_rows(expected)


def test_route_flows_are_directional_and_use_earliest_peak_hour(spark):
    south = (1.0, 5.0)
    north = (2.0, 5.0)
    km_per_degree = 6371 * math.pi / 180
    rows = [
        make_trip(time=time, origin=south, destination=north)
        for time in ("2024-01-01 17:00", "2024-01-02 06:00", None)
    ]
    rows.append(make_trip(time=None, origin=north, destination=south))
    expected = [
        ("alder", 100, 500, 200, 500, 3, km_per_degree, 6),
        ("alder", 200, 500, 100, 500, 1, km_per_degree, None),
    ]
    assert_close_rows(locations.route_flows(make_trips_df(spark, rows)), expected)


def test_rollup_distinguishes_subtotals_from_null_values(fact, regions, sources):
    result_df = reports.dashboard_rollup(
        fact(("a", "k", "01-05", 2), ("?", "k", "01-31 23:00", 3)), regions, sources
    )
    keys_by_grouping_id = {
        0: ("KIOSK", MONDAY),
        1: ("KIOSK", None),
        2: (None, MONDAY),
        3: (None, None),
    }
    region_totals = [(0, "Alder", 2, 1), (0, None, 3, 1), (4, None, 5, 2)]
    assert count_rows(result_df) == count_rows(
        (bit + n, region, *keys_by_grouping_id[n], *sums)
        for bit, region, *sums in region_totals
        for n in keys_by_grouping_id
    )


def test_tied_sources_share_a_rank(fact, regions, sources):
    fact_df = fact(
        ("a", "k", None, 2),
        ("a", "c", "01-01", 1),
        ("a", "c", "01-01", 1),
        ("a", None, "01-01", 1),
    )
    expected = [
        ("Alder", "KIOSK", 2, 0.4, 1),
        ("Alder", "Cheap_Mobile", 2, 0.4, 1),
        ("Alder", None, 1, 0.2, 3),
    ]
    assert count_rows(
        reports.source_share_by_region(fact_df, regions, sources)
    ) == count_rows(expected)


def test_standard_reports_returns_all_three_reports(fact, regions, sources):
    fact_df = fact(
        ("a", "k", "01-01", 1), ("a", "k", "01-02", 2), ("b", "c", "01-03", 7)
    )
    expected = [
        ("weekly", "Alder", None, at("2024-01-01"), 1.5),
        ("weekly", "Birch", None, at("2024-01-01"), 7.0),
        ("latest", None, "Cheap_Mobile", at("2024-01-03"), None),
        ("cheap_mobile", "Birch", None, None, None),
    ]
    assert count_rows(
        reports.standard_reports(fact_df, regions, sources)
    ) == count_rows(expected)


@pytest.mark.parametrize(
    "rows",
    [
        [make_trip(datasource="Zeta"), make_trip(datasource="alpha")],
        [
            make_trip("b1", "a", "alpha"),
            make_trip("b1", "b", "alpha"),
            make_trip("b1", "Z", "late", "2024-06-01 08:00"),
        ],
    ],
    ids=["sources", "regions"],
)
def test_load_and_report_breaks_ties_on_lowercased_labels(spark, tmp_path, rows):
    result_df = load_and_report(spark, export(tmp_path, {"trips": rows}))
    assert [
        row.datasource for row in result_df.collect() if row.report == "latest"
    ] == ["alpha"]


def test_batch_profile_computes_quality_metrics(spark):
    first_batch = "2024-01-01 08-05-00"
    second_batch = "2024-01-02 00-00-00"
    trip_time = at("2024-01-01 08:05")
    rows = [
        make_trip(first_batch),
        make_trip(first_batch),
        make_trip(first_batch, "ALDER", None),
        make_trip(second_batch),
        make_trip(second_batch, None, time=None),
    ]
    rows.append(make_trip(second_batch, "Alder ", time="2024-01-01 08:04"))
    expected = [
        (first_batch, 3, 1, 1, 1, 0, 1, 0, trip_time, trip_time, 0),
        (second_batch, 3, 0, 2, 1, 1, 0, 1, at("2024-01-01 08:04"), trip_time, 1),
    ]
    assert count_rows(quality.batch_profile(make_trips_df(spark, rows))) == count_rows(
        expected
    )


def test_merge_counts_one_insert_per_new_key_then_updates(spark, fact):
    existing_df = fact(*[(key("alder"), key("kiosk"), "01-01 08:00", 5)] * 2)
    rows = [
        make_trip("b1"),
        make_trip("b1", "ALDER"),
        make_trip("b1", None, None, None),
        make_trip("b2", None, None, None),
    ]
    expected = [("b1", 3, 1, 1, 2, 13), ("b2", 1, 0, 1, 2, 14)]
    assert count_rows(
        facts.count_merge_changes(make_trips_df(spark, rows), existing_df)
    ) == count_rows(expected)


def test_file_validation_and_schema_inference(spark):
    # Synthetic uploads with a blank line, a repeated header, too few or too many fields, and unparseable values.
    header = "Region,datasource,datetime,seats"
    csv_text = f'{header}\n"a,b",s,2024-01-01T08:00:00,1\n \n{header}\n,s\nc,,2024-02-30 00:00:00,2.5,x'
    lines_df = make_lines_df(spark, b1=csv_text, b2="area,datetime")
    expected_validation = [
        ("b1", True, "", 4, 2, 1, 1, 3),
        ("b2", False, "region,datasource", 0, 0, 0, 0, 0),
    ]
    assert count_rows(file_checks.validate_files(lines_df)) == count_rows(
        expected_validation
    )
    assert sorted(file_checks.infer_schemas(lines_df).collect()) == [
        ("b1", 1, "Region", 2, "string"),
        ("b1", 2, "datasource", 2, "string"),
        ("b1", 3, "datetime", 2, "string"),
        ("b1", 4, "seats", 2, "number"),
        ("b2", 1, "area", 0, "string"),
        ("b2", 2, "datetime", 0, "string"),
    ]


def test_duration_regression_on_two_points_has_zero_rmse(spark):
    uploads_df = create_small_df(
        spark, [("1", "b1", 1_234_567), ("2", "b2", 987_654_321)], UPLOAD_SCHEMA
    )
    log_rows = [(run_id, at("2024-01-01"), FACT_STAGE.start) for run_id in "12"]
    end_times = {"1": "2024-01-01 00:00:03.3", "2": "2024-01-02 21:11:07.7"}
    log_rows += [
        (run_id, at(time), FACT_STAGE.success) for run_id, time in end_times.items()
    ]
    assert (
        timing.stage_duration_model(
            uploads_df, create_small_df(spark, log_rows, STATUS_SCHEMA)
        )
        .first()
        .rmse
        < 1e-9
    )
