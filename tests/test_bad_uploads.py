"""Tests for replayed, corrupt or irregularly quoted uploads. All bad data is synthetic."""

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from tests.building import at, land, make_lines_df
from tests.comparing import count_rows
from tripstar.operators.facts import subtract_counts
from tripstar.operators.file_checks import (
    parse_headers,
    validate_records,
    validate_files,
)
from tripstar.plans.quarantine import quarantine_bad_records
from tripstar.runtime import new_scratch_folder, create_small_df
from tripstar.schemas import FACT_SCHEMA
from tripstar.sources.lake import Lake

HEADER = "region,datasource,datetime"
RECORD = "Elm,web,2025-01-01 01:00:00"
FACT_KEY = ("Elm", "web", at("2025-01-01 01:00"))


def test_subtract_counts_rejects_negative_result(spark):
    with pytest.raises(Exception, match="below zero in the cell Elm web"):
        subtract_counts(
            *(
                create_small_df(spark, [(*FACT_KEY, count)], FACT_SCHEMA)
                for count in (1, 2)
            )
        ).collect()


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.text('a ,,""\\#', max_size=12), min_size=80))
@example(['"open,s,2025-01-01 02:00:00', '"North, ""Old"" Town",s,2025-01-01 01:00:00'])
def test_validation_and_load_parse_fields_identically(spark, records):
    lines_df = make_lines_df(spark, b1="\n".join([HEADER, *records]))
    lake = Lake(spark, new_scratch_folder(spark, "lake"))
    (loaded,) = lake.landing.read_text(
        lake.landing.layouts(lake.landing.land_lines(lines_df))
    )
    validated_rows = validate_records(lines_df, parse_headers(lines_df)).collect()
    assert count_rows(row.fields for row in validated_rows) == count_rows(
        loaded.rows.drop("batch_id")
    )


def test_header_parsing_ignores_byte_order_mark(spark):
    lines_df = make_lines_df(
        spark,
        b1=f'\ufeff"region",datasource,datetime\n{RECORD}\n"open,s,2025-01-01 02:00:00',
    )
    assert count_rows(validate_files(lines_df)) == count_rows(
        [("b1", True, "", 2, 1, 0, 1, 1)]
    )
