"""Property-based tests for invariants that must hold regardless of how trips are batched."""

from collections import Counter
from functools import reduce

from hypothesis import given, settings
from hypothesis import strategies as st

from tests import odd_tables
from tests.building import make_trips_df
from tests.comparing import count_rows
from tests.odd_tables import key
from tripstar.operators import dimensions, facts, legacy
from tripstar.schemas import REGIONS

BATCH_IDS = ("b1", "b2", "b3")
HYPOTHESIS_SETTINGS = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def lists_of_trips(regions, sources, times):
    column_strategies = [
        st.sampled_from(values) for values in (BATCH_IDS, regions, sources, times)
    ]
    return st.lists(
        st.tuples(*column_strategies, *[st.none()] * 4), min_size=20, max_size=60
    )


EDGE_CASE_TRIPS = lists_of_trips(
    odd_tables.REGIONS[:7], odd_tables.SOURCES[:3], odd_tables.TIMES[:4]
)
CLEAN_TRIPS = lists_of_trips(
    ["Alder", "Birch"], ["kiosk", "web"], odd_tables.TIMES[1:4]
)


def make_batch_df(spark, rows, batch_id):
    return make_trips_df(spark, [row for row in rows if row[0] == batch_id])


def reference_trip_counts(rows):
    hourly_counts = Counter(
        (
            key(region),
            key(source),
            time and time.replace(minute=0, second=0, microsecond=0),
        )
        for _, region, source, time, *_ in rows
    )
    return count_rows((*fact_key, count) for fact_key, count in hourly_counts.items())


@HYPOTHESIS_SETTINGS
@given(EDGE_CASE_TRIPS, st.permutations(BATCH_IDS))
def test_adding_batch_counts_is_order_independent_and_reversible(
    spark, rows, batch_order
):
    batch_counts = [
        facts.aggregate_hourly_counts(make_batch_df(spark, rows, batch_id))
        for batch_id in batch_order
    ]
    fact_df = reduce(facts.add_counts, batch_counts)
    assert count_rows(fact_df) == reference_trip_counts(rows)
    assert count_rows(
        facts.subtract_counts(fact_df, batch_counts[0])
    ) == reference_trip_counts(row for row in rows if row[0] != batch_order[0])


@HYPOTHESIS_SETTINGS
@given(EDGE_CASE_TRIPS)
def test_merge_dimension_deduplicates_keys_and_keeps_first_spelling(spark, rows):
    batch_dimensions = [
        dimensions.build_dimension(make_batch_df(spark, rows, batch_id), REGIONS)
        for batch_id in BATCH_IDS
    ]
    merged_df = reduce(
        lambda acc, df: dimensions.merge_dimension(acc, df, REGIONS), batch_dimensions
    )
    batch_regions_desc = sorted(
        (row[:2] for row in rows if row[1] is not None), reverse=True
    )
    assert count_rows(merged_df) == count_rows(
        {key(region): region for _, region in batch_regions_desc}.items()
    )


@HYPOTHESIS_SETTINGS
@given(CLEAN_TRIPS)
def test_legacy_fact_matches_reference_for_clean_trips(spark, rows):
    assert count_rows(
        legacy.build_fact(make_trips_df(spark, rows)).drop("true_trips")
    ) == reference_trip_counts(rows)
