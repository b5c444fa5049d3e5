"""Edge-case tests for column expressions."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import at
from tests.odd_tables import key
from tripstar.functions import csv_lines, geo, labels, messages, parsing, times
from tripstar.runtime import create_small_df
from tripstar.schemas import NUMBER, TEXT, TIME, make_schema


def apply(spark, column_fn, values, data_type=TEXT):
    df = create_small_df(
        spark, [(value,) for value in values], make_schema(comments=data_type)
    )
    return [row[0] for row in df.select(column_fn(F.col("comments"))).collect()]


def assert_maps(spark, column_fn, expected, data_type=TEXT):
    assert dict(zip(expected, apply(spark, column_fn, expected, data_type))) == expected


def test_surrogate_key_normalizes_only_case(spark):
    assert apply(spark, labels.surrogate_key, ["ABC", None]) == [
        "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad",
        None,
    ]
    input_labels = ["", " ABC", "\u00c9vry", "E\u0301vry", "İzmir", "ΟΔΟΣ", "Straße"]
    assert_maps(
        spark, labels.surrogate_key, {label: key(label) for label in input_labels}
    )


def test_spelling_family_trims_spaces_and_normalizes_unicode_but_keeps_tabs(spark):
    assert_maps(
        spark,
        labels.spelling_family,
        {" E\u0301vry ": "\u00e9vry", "\tA b": "\ta b", " ": "", None: None},
    )


def test_hour_and_week_truncation_ignores_daylight_saving(spark):
    hours = {
        "2024-03-10 02:30": "2024-03-10 02:00",
        "1969-12-31 23:59:59.999999": "1969-12-31 23:00",
    }
    assert_maps(
        spark,
        times.hour_bucket,
        {at(time): at(hour) for time, hour in hours.items()} | {None: None},
        TIME,
    )
    weeks = {
        at("2025-01-01"): date(2024, 12, 30),
        at("2024-01-07 23:59:59"): date(2024, 1, 1),
        None: None,
    }
    assert_maps(spark, times.week_start, weeks, TIME)


def test_durations_preserve_precision_and_sign_across_daylight_saving(spark):
    start = F.lit("2024-03-10 01:00:00").cast(TIME)
    end_times = [at("2024-03-10 03:59:59.999999"), at("2024-03-10 00:59:59.5"), None]
    assert apply(
        spark, lambda end: times.seconds_between(start, end), end_times, TIME
    ) == [10799.999999, -0.5, None]
    assert apply(
        spark,
        lambda end: times.whole_units_between(start, end, times.HOUR),
        end_times,
        TIME,
    ) == [2, 0, None]


def test_upload_time_requires_valid_timestamp_in_batch_id_format(spark):
    invalid = [
        "",
        "007",
        "2025-02-30 00-00-00",
        "2025-01-01 00:00:00",
        "2025-01-01T00-00-00",
        "2025-1-1 00-00-00",
    ]
    expected = {"2024-03-10 02-30-00": at("2024-03-10 02:30"), **dict.fromkeys(invalid)}
    assert_maps(spark, times.upload_time, expected)


def test_parsing_is_strict(spark):
    invalid = [
        "",
        "2025",
        "2025-01-01 00:00",
        "2025-01-01 23:59:60",
        "0000-01-01 00:00:00",
        "2025-01-01 00:00:00\n",
    ]
    valid = {"2024-02-29T01:02:03.4": at("2024-02-29 01:02:03.4")}
    assert_maps(spark, parsing.parse_time, valid | dict.fromkeys(invalid))
    invalid = ["", ".", "-", "1e", "1f", "NaN", "Infinity", "1 ", "1,5", "١"]
    assert_maps(
        spark,
        parsing.parse_number,
        {"-.5": -0.5, "+1.": 1.0, "1E3": 1000.0, **dict.fromkeys(invalid)},
    )


@pytest.mark.parametrize(
    ("values", "kind"),
    [
        (["1", "-2", None], "integer"),
        (["1", "2.5"], "number"),
        (["9" * 19], "number"),
        (["TRUE", "false"], "boolean"),
        (["2024-02-29"], "date"),
        (["2025-02-29"], "string"),
        (["2024-02-29 00:00:00", "2024-02-29T00:00:00.5"], "timestamp"),
        (["2024-02-29", "2024-02-29 00:00:00"], "string"),
        (["1", "true"], "string"),
        ([None], "string"),
    ],
)
def test_infers_narrowest_common_type(spark, values, kind):
    assert apply(
        spark,
        lambda text: parsing.value_type_name(parsing.infer_common_type(text)),
        values,
    ) == [kind]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.tuples(st.text('a ,"\\é😀\u2028\x1f$'), st.booleans()), min_size=1),
        min_size=10,
    )
)
def test_csv_fields_round_trip(spark, records):
    def serialize_field(field, force_quotes):
        escaped = field.replace("\\", "\\\\").replace('"', '\\"')
        return f'"{escaped}"' if force_quotes or {",", '"'} & set(field) else field

    lines = [
        ",".join(serialize_field(*field) for field in record) for record in records
    ]
    expected_fields = [[field for field, _ in record] for record in records]
    n_columns = max(map(len, expected_fields))
    padded = [
        (
            [field or None for field in fields] + [None] * (n_columns - len(fields)),
            len(fields) < n_columns,
        )
        for fields in expected_fields
    ]
    parsed = apply(spark, lambda line: csv_lines.parse_line(line, n_columns), lines)
    assert all(
        actual == expected
        for line, actual, expected in zip(lines, parsed, padded)
        if line
    )
    assert [csv_lines.split_header(spark, line) for line in lines] == expected_fields


def test_route_id_decodes_to_grid_cells(spark):
    schema = make_schema(
        origin_lat=NUMBER,
        origin_lon=NUMBER,
        destination_lat=NUMBER,
        destination_lon=NUMBER,
    )
    trips_df = create_small_df(
        spark, [(90.0, 180.0, -90.0, -180.0), (-0.001, 0.29, 0.0, 1.0)], schema
    )
    actual = trips_df.select(
        *geo.route_columns(geo.route_id()), geo.trip_km()
    ).collect()
    assert [row[:4] for row in actual] == [
        (9000, 18000, -9000, -18000),
        (-1, 28, 0, 100),
    ]
    assert actual[0][4] == pytest.approx(20015.087)


def test_extracts_stage_name_from_failure_message(spark):
    message = messages.failure_message(
        messages.FACT_STAGE, "publish facttrips", "lost in stage 7: retry"
    )
    expected = {
        message: "fact",
        "Error when trying to read: lost in stage 7: retry": None,
    }
    assert_maps(spark, lambda _: messages.failed_stage_name(), expected)
