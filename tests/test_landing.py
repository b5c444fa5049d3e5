"""Tests for the landing zone and the raw layer."""

import itertools
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import odd_tables
from tests.building import (
    FIRST_UPLOAD,
    at,
    land,
    make_lines_df,
    make_trip,
    make_trips_df,
)
from tests.comparing import count_rows
from tripstar.plans.quarantine import quarantine_bad_records, read_quarantined_records
from tripstar.sources.landing import BatchAlreadyLanded, sanitize_column_names


def contents(folder):
    return {
        path: path.read_bytes()
        for path in Path(folder.path).rglob("*")
        if path.is_file()
    }


def test_write_with_already_landed_batch_is_rejected_entirely(spark, lake, tmp_path):
    lake.landing.land(make_trips_df(spark, [make_trip("b1")]))
    before = contents(lake.landing.folder)
    (tmp_path / "trips.csv").write_text(FIRST_UPLOAD)
    with pytest.raises(BatchAlreadyLanded, match="b1"):
        lake.landing.land(
            make_trips_df(spark, [make_trip("b1", "Birch"), make_trip("b2")])
        )
    with pytest.raises(BatchAlreadyLanded):
        lake.landing.land_lines(make_lines_df(spark, b1=FIRST_UPLOAD))
    with pytest.raises(BatchAlreadyLanded):
        lake.landing.upload(str(tmp_path / "trips.csv"), "b1")
    assert contents(lake.landing.folder) == before


def test_large_file_is_split_into_part_files_with_headers(spark, lake):
    records = [f"r{i},s" for i in range(100)] + ["region,datasource"]
    lake.landing.land_lines(
        make_lines_df(spark, b1="\n".join(["region,datasource", *records])),
        lines_per_stripe=7,
    )
    assert len(lake.landing.batch_folder("b1").data_files()) == 8
    (group,) = lake.landing.read_text(lake.landing.layouts(["b1"]))
    assert count_rows(group.rows.drop("batch_id")) == count_rows(
        record.split(",") for record in records
    )
    lines = [
        row.line_text
        for row in lake.landing.read_lines(["b1"]).orderBy("line_no").collect()
    ]
    assert (lines[0], sorted(lines[1:])) == ("region,datasource", sorted(records))


def test_line_numbers_are_preserved_across_input_splits(spark, lake, set_conf):
    files = {
        "b1": "region\n\n" + "".join(f"line {line_no}\n" for line_no in range(3, 300)),
        "b2": FIRST_UPLOAD,
    }
    set_conf({"spark.sql.files.maxPartitionBytes": "200"})
    assert count_rows(lake.landing.read_lines(land(lake, **files))) == count_rows(
        make_lines_df(spark, **files)
    )


def test_files_with_mismatched_headers_are_logged_and_skipped(lake, caplog):
    batch_ids = land(
        lake,
        b1="REGION,datasource\nAlder,kiosk\n",
        b2="datasource,region\nkiosk,Alder\n",
        b3="",
    )
    trips_df, rejected = lake.landing.read_declared(
        [*batch_ids, "b4"], ["region", "datasource"]
    )
    assert count_rows(trips_df) == count_rows([make_trip(time=None)])
    assert sorted(rejected) == ["b2", "b3", "b4"]
    assert "Rejected batch b2: the header is datasource,region" in caplog.text


def test_duplicate_empty_and_reserved_column_names_are_made_unique():
    assert sanitize_column_names(["a", "A", "", "Batch_Id", "A_2"]) == [
        "a",
        "A_2_2",
        "_3",
        "Batch_Id_4",
        "A_2",
    ]


def test_every_record_is_either_valid_or_quarantined_once(spark, lake):
    lines_df = make_lines_df(
        spark,
        **{batch_id: "\n".join(lines) for batch_id, lines in odd_tables.FILES.items()},
    )
    for _ in range(2):
        quarantine_bad_records(lake, lines_df)
    valid = lake.raw.open(lake.raw.batch_ids())
    record_count = lines_df.filter(
        (F.col("line_no") > 1) & (F.trim("line_text") != "")
    ).count()
    assert valid.trips.count() + read_quarantined_records(lake).count() == record_count
    assert (
        valid.trips.dropna(subset=["region", "datasource", "datetime"]).count()
        == valid.trips.count()
        > 0
    )
    assert "seats" in valid.columns["009"]
