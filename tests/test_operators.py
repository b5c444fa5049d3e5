"""Unit tests for operators, using small inputs whose results can be verified by hand."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.building import EXPECTED_TRIP_COUNTS, at, make_trip, make_trips_df
from tests.comparing import count_rows
from tests.odd_tables import key
from tripstar.operators import duplicates, facts, legacy, relational, reports, timing
from tripstar.runtime import create_small_df
from tripstar.schemas import (
    COUNT,
    FACT_SCHEMA,
    REGIONS,
    SOURCES,
    STATUS_SCHEMA,
    TEXT,
    UPLOAD_SCHEMA,
    make_schema,
)

START = "Running Raw Layer"
SUCCESS = "RAW Layer runs successfully!"


def star(spark, trip_counts):
    fact_rows = [
        (key(region), key(source), hour, count)
        for (region, source, hour), count in trip_counts.items()
    ]
    region_rows, source_rows = (
        {(key(group[i]), group[i]) for group in trip_counts} for i in (0, 1)
    )
    tables = (
        (fact_rows, FACT_SCHEMA),
        (region_rows, REGIONS.schema),
        (source_rows, SOURCES.schema),
    )
    return [create_small_df(spark, rows, schema) for rows, schema in tables]


def log(spark, *rows):
    return create_small_df(
        spark,
        [(run_id, at(time), message) for run_id, time, message in rows],
        STATUS_SCHEMA,
    )


def test_weekly_average_is_per_fact_row_with_weeks_starting_monday(spark):
    fact_df, regions_df, _ = star(
        spark,
        EXPECTED_TRIP_COUNTS | {(None, "web", None): 4, ("Alder", "web", None): 2},
    )
    assert [
        tuple(row) for row in reports.weekly_avg_trips(fact_df, regions_df).collect()
    ] == [
        ("Alder", date(2024, 1, 1), 5 / 3, 1),
        ("Alder", None, 2.0, 2),
        ("Birch", date(2024, 1, 1), 1.0, 1),
        ("Birch", date(2024, 1, 8), 1.0, 1),
        ("Cedar", date(2024, 1, 8), 3.0, 3),
        ("Dogwood", date(2024, 1, 8), 1.0, 1),
        (None, None, 4.0, 4),
    ]


def test_latest_datasource_ranks_regions_by_row_count_not_trip_count(spark):
    assert count_rows(
        reports.latest_datasource(*star(spark, EXPECTED_TRIP_COUNTS))
    ) == count_rows([("fleet_app", at("2024-01-08"))])


def test_null_region_counts_toward_top_regions_but_is_excluded_from_result(spark):
    trip_counts = {(None, "web", at(f"2024-02-0{day}")): 1 for day in (1, 2, 3)}
    trip_counts |= {
        ("Birch", "van", at("2024-01-09")): 1,
        ("Alder", "kiosk", at("2024-01-01")): 1,
    }
    assert count_rows(
        reports.latest_datasource(*star(spark, trip_counts))
    ) == count_rows([("kiosk", at("2024-01-01"))])


def test_only_legacy_regions_for_source_returns_all_regions(spark):
    tables = star(spark, EXPECTED_TRIP_COUNTS)
    assert count_rows(reports.regions_for_source(*tables)) == count_rows(
        [("Alder",), ("Cedar",)]
    )
    assert count_rows(reports.regions_for_source(*tables, name="WEB")) == count_rows(
        [("Dogwood",)]
    )
    assert count_rows(legacy.regions_for_source(*tables)) == count_rows(
        [("Alder",), ("Birch",), ("Cedar",), ("Dogwood",)]
    )


def test_legacy_fact_counts_trip_once_per_pair_of_known_case_variants(spark):
    rows = [
        make_trip("d1"),
        make_trip("d1", "ALDER"),
        make_trip("d1", None),
        make_trip("d2", None),
        make_trip("d2", datasource="KIOSK"),
    ]
    result_df = legacy.build_fact(make_trips_df(spark, rows)).select(
        "cdregion", "count_trips", "true_trips"
    )
    assert count_rows(result_df) == count_rows(
        [(key("alder"), 8, 3), (None, 1, 1), (None, 2, 1)]
    )


def test_subtract_counts_drops_rows_reduced_to_zero_but_keeps_existing_zeros(spark):
    fact_df = create_small_df(
        spark,
        [("a", None, None, 2), ("b", None, None, 3), ("c", None, None, 0)],
        FACT_SCHEMA,
    )
    counts_df = create_small_df(
        spark, [("a", None, None, 2), ("b", None, None, 1)], FACT_SCHEMA
    )
    assert count_rows(facts.subtract_counts(fact_df, counts_df)) == count_rows(
        [("b", None, None, 2), ("c", None, None, 0)]
    )


def test_duplicate_batch_detection_is_exact_when_all_checksums_collide(spark):
    regions_by_batch = {
        "b1": "AAB",
        "b2": "ABB",
        "b3": "BAB",
        "b4": "BAA",
        "b5": "AAb",
        "b6": "BBA",
        "b7": "AB",
    }
    trips_df = make_trips_df(
        spark,
        [
            make_trip(batch_id, region, None)
            for batch_id, regions in regions_by_batch.items()
            for region in regions
        ],
    )
    expected = {"b3": "b2", "b4": "b1", "b6": "b2"}
    assert duplicates.find_duplicate_batches(trips_df) == expected
    assert duplicates.find_duplicate_batches(trips_df, trip_hash=F.lit(0)) == expected


def test_successful_attempt_uses_latest_start_before_first_success(spark):
    starts = [
        "2024-01-01 10:00",
        "2024-01-02 23:59:59.25",
        "2024-01-03 00:00:00.75",
        "2024-01-04 00:00",
    ]
    successes = ["2024-01-03 00:00:00.5", "2024-01-05 00:00"]
    rows = [
        *(("retried", time, START) for time in starts),
        *(("retried", time, SUCCESS) for time in successes),
    ]
    rows += [
        ("backwards", "2024-01-01", SUCCESS),
        ("backwards", "2024-01-02", START),
        ("bare", "2024-01-01", SUCCESS),
    ]
    result_df = timing.find_successful_attempts(log(spark, *rows)).select(
        "hashid", "seconds"
    )
    assert count_rows(result_df) == count_rows([("retried", 1.25), ("backwards", None)])


def test_peak_concurrency_includes_runs_from_earlier_days_and_excludes_just_ended_runs(
    spark,
):
    intervals = [
        ("01 23:00", "03 12:00"),
        ("03 08:00", "03 09:00"),
        ("03 09:00", "03 10:00"),
        ("03 11:00", "03 11:00"),
    ]
    rows = [
        (str(interval), f"2024-01-{time}", message)
        for interval in intervals
        for time, message in zip(interval, (START, SUCCESS))
    ]
    result_df = timing.peak_concurrent_runs(log(spark, *rows)).drop("stage")
    assert count_rows(result_df) == count_rows(
        [(date(2024, 1, 1), 1, 1, False), (date(2024, 1, 3), 2, 2, False)]
    )


@pytest.mark.parametrize(
    ("sizes", "line"),
    [((1, 2, 3), (5.0, 10.0, 0.0)), ((0.1, 0.1, 0.1), (None, None, None))],
)
def test_duration_regression_requires_two_distinct_upload_sizes(spark, sizes, line):
    uploads_df = create_small_df(
        spark,
        [(str(run_id), "b", int(size * 1e6)) for run_id, size in enumerate(sizes, 1)],
        UPLOAD_SCHEMA,
    )
    rows = [(run_id, "2024-01-01", START) for run_id in "123"] + [
        (run_id, f"2024-01-01 00:00:{run_id}5", SUCCESS) for run_id in "123"
    ]
    assert timing.stage_duration_model(uploads_df, log(spark, *rows)).first()[
        2:
    ] == pytest.approx(line, abs=1e-6)


def test_running_totals_accumulate_across_buckets_and_treat_null_as_a_group(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice(["a", "b", None]), position // 7, position, rng.randint(-5, 9))
        for position in range(200)
    ]
    group_totals, running_totals = Counter(), []
    for group, _, _, amount in rows:
        group_totals[group] += amount
        running_totals.append(group_totals[group])

    df = create_small_df(
        spark, rows, make_schema(group=TEXT, bucket=COUNT, place=COUNT, amount=COUNT)
    )
    result_df = relational.with_running_total(
        df, "amount", ["group"], "bucket", ["place"]
    )
    expected = [
        (row[2], total, group_totals[row[0]])
        for row, total in zip(rows, running_totals)
    ]
    assert count_rows(
        result_df.select("place", "running_total", "group_total")
    ) == count_rows(expected)


def test_repeat_rows_numbers_copies_across_chunks(spark):
    counts = {"none": 0, "one": 1, "full": 4, None: 9}
    df = create_small_df(spark, counts.items(), make_schema(name=TEXT, times=COUNT))
    expected = [
        (name, copy_no)
        for name, count in counts.items()
        for copy_no in range(1, count + 1)
    ]
    assert count_rows(relational.repeat_rows(df, "times", chunk=4)) == count_rows(
        expected
    )
