"""Tests for reconciling and correcting counts inherited from a legacy warehouse."""

from datetime import date

import pytest

from tests.building import at, make_trip, make_trips_df
from tests.comparing import count_rows
from tests.odd_tables import key
from tripstar.operators.corrections import reconcile_counts
from tripstar.plans.weekly_report import build_region_report
from tripstar.runtime import create_small_df
from tripstar.schemas import FACT_SCHEMA, REGIONS, SOURCES
from tripstar.sources.tables import Table

EIGHT_AM = at("2024-01-01 08:00")


def adopt(lake, fact_rows, regions=(), sources=("kiosk",)):
    """Create the star schema tables from (region, source, time, count) fact rows and dimension labels."""
    keyed_rows = [
        (key(region), key(source), *rest) for region, source, *rest in fact_rows
    ]
    lake.fact.create_if_absent(create_small_df(lake.spark, keyed_rows, FACT_SCHEMA))
    for dimension, labels in ((REGIONS, regions), (SOURCES, sources)):
        dimension_df = create_small_df(
            lake.spark, [(key(label), label) for label in labels], dimension.schema
        )
        lake.dimensions[dimension].create_if_absent(dimension_df)


def test_reconcile_counts_classifies_each_discrepancy_type(spark):
    cases = {
        "no_raw": (3, 0),
        "lost": (0, 2),
        "short": (1, 2),
        "doubled": (4, 2),
        "excess": (3, 2),
        None: (2, 2),
    }
    trips = [
        make_trip(region=name and name.upper())
        for name, (_, raw_count) in cases.items()
        for _ in range(raw_count)
    ]
    fact_rows = [
        (key(name), key("kiosk"), EIGHT_AM, 1)
        for name, (stored_count, _) in cases.items()
        for _ in range(stored_count)
    ]
    discrepancies_df = reconcile_counts(
        make_trips_df(spark, trips), create_small_df(spark, fact_rows, FACT_SCHEMA)
    ).drop("cddatasource", "datetime")
    assert count_rows(discrepancies_df) == count_rows(
        (key(name), *counts, counts[0] - counts[1], name)
        for name, counts in cases.items()
        if name
    )


def test_region_report_prunes_week_partitions_outside_date_range(lake):
    counts = {
        "01-02 23": 100,
        "01-03 00": 1,
        "01-07 23": 2,
        "01-09 23": 5,
        "01-10 00": 100,
        "01-15 00": 100,
    }
    fact_rows = [
        ("élm", "kiosk", at(f"2024-{time}:00"), count) for time, count in counts.items()
    ]
    adopt(
        lake,
        [*fact_rows, ("élm ", "kiosk", at("2024-01-04"), 9), ("élm", None, None, 9)],
        ["élm", "Élm", "élm "],
    )
    report_df = build_region_report(lake, "ÉLM", date(2024, 1, 3), date(2024, 1, 9))
    assert report_df.collect() == [
        ("élm", date(2024, 1, 1), 2, 3, 1.5),
        ("élm", date(2024, 1, 8), 1, 5, 5.0),
    ]
    assert {path.split("/")[-2] for path in report_df.inputFiles()} == {
        "week=20240101",
        "week=20240108",
        "dimregions",
    }
