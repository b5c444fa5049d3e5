"""Tests for load and correction jobs, from the landing zone to the serving layer."""

from itertools import count

import pytest

from tests.building import (
    at,
    land,
    make_trip,
    make_trips_df,
)
from tests.comparing import count_rows
from tripstar.functions.messages import FACT_STAGE, STAGES
from tripstar.operators.dimensions import build_dimension
from tripstar.operators.facts import summarize_labels_and_days
from tripstar.operators.quality import star_integrity_audit
from tripstar.plans.quarantine import quarantine_bad_records
from tripstar.queries.inputs import table
from tripstar.schemas import DIMENSIONS
from tripstar.sources.tables import Table

EIGHT_AM = at("2024-01-01 08:00")


def snapshot(lake):
    return [count_rows(df) for df in lake.star()]


def assert_published(lake):
    for name, star_table in lake.star_tables.items():
        assert count_rows(lake.serving.read(name)) == count_rows(star_table.read())


def test_trip_summary_preserves_dimension_members_and_partitions(spark, lake):
    timestamped_rows = [
        make_trip("b1", "alder"),
        make_trip("b1", "alder"),
        make_trip("b2", "ALDER", None, "2024-01-07 23:59:59"),
    ]
    edge_case_rows = [
        make_trip("b2", None, None, None),
        make_trip("b3", "", "web", None),
        make_trip("b3", None, "", "1970-01-01 00:00"),
    ]
    for rows in (timestamped_rows, timestamped_rows + edge_case_rows, []):
        trips_df = make_trips_df(spark, rows)
        for dimension in DIMENSIONS:
            assert count_rows(
                build_dimension(summarize_labels_and_days(trips_df), dimension)
            ) == count_rows(build_dimension(trips_df, dimension))
        for target_table in (lake.counted_trips, lake.fact):
            assert set(
                target_table.partitions_of(summarize_labels_and_days(trips_df))
            ) == set(target_table.partitions_of(trips_df))
