"""End-to-end tests for the command-line interface."""

import json

import pytest
from tests.building import (
    EXPECTED_TRIP_COUNTS,
    FIRST_UPLOAD,
    SECOND_UPLOAD,
    cells,
    land,
    get_log_messages,
)
from tests.comparing import count_rows
from tripstar.cli import main
from tripstar.plans.weekly_report import get_report_table
from tripstar.sources.database import Database


@pytest.fixture
def run(lake, capsys):
    def run_command(command, *args, exit_code=0):
        assert main([command, *map(str, args), "--root", lake.root.path]) == exit_code
        captured = capsys.readouterr()
        return captured.err if exit_code else captured.out

    return run_command


def test_upload_load_by_stage_retract_and_report(spark, lake, run, tmp_path):
    first_csv = tmp_path / "first.csv"
    second_csv = tmp_path / "second.csv"
    first_csv.write_text(FIRST_UPLOAD)
    second_csv.write_text(SECOND_UPLOAD)

    ids = json.loads(run("upload", first_csv))
    assert count_rows(lake.uploads.read()) == count_rows(
        [(ids["run_id"], ids["batch_id"], len(FIRST_UPLOAD))]
    )
    run("upload", second_csv, "--batch-id", "b2", "--land-only")
    for stage in ("raw", "dimregions", "dimdatasources", "fact"):
        run("load", "--batch-id", "b2", "--run-id", "by stage", "--stage", stage)
    assert len(get_log_messages(lake, "by stage")) == 8

    run("upload", second_csv, "--batch-id", "b3")
    assert json.loads(run("retract")) == {"retracted": ["b3"]}
    assert cells(lake) == EXPECTED_TRIP_COUNTS
    assert count_rows(lake.serving.read("facttrips")) == count_rows(lake.fact.read())

    assert "fleet_app" in run("report", "latest_datasource")
    run(
        "report",
        "regions_for_source",
        "--options",
        '{"name": "web"}',
        "--output",
        tmp_path / "report",
    )
    assert count_rows(spark.read.parquet(str(tmp_path / "report"))) == count_rows(
        [("Dogwood",)]
    )
    assert run("watch", "status").count("Fact Layer runs successfully!") == 3
    run("refresh", "--batch-id", "b2")
    assert get_report_table(lake).read().count() == 5


def test_correction_and_database_commands(spark, lake, run, set_conf):
    land(lake, b1=FIRST_UPLOAD, b2=SECOND_UPLOAD.replace("Alder", "Alder "))
    run("load", "--batch-id", "b1")
    run("load", "--batch-id", "b2", "--stage", "raw", "dimregions", "dimdatasources")
    assert "lost" in run("correct", "--batch-id", "b2")
    run("merge-labels")
    assert cells(lake) == EXPECTED_TRIP_COUNTS
    assert "1.6666" in run("weekly", "ALDER", "2024-01-01", "2024-01-07")

    with pytest.raises(SystemExit, match="jdbc.url"):
        main(["declare"])
    database = Database.embedded(spark)
    set_conf({"spark.tripstar.jdbc.url": database.url})
    assert main(["declare"]) == 0
    assert json.loads(run("publish-months", "--batch-id", "b2")) == {"months": [202401]}
    assert count_rows(database.read("trips.facttrips")) == count_rows(lake.fact.read())


def test_load_defaults_to_pending_batches_and_results_are_queryable_in_sql(
    spark, lake, run
):
    land(lake, b1=FIRST_UPLOAD, undated="region,datasource\nAlder,kiosk")
    assert "no column datetime" in run("load", exit_code=1)
    land(lake, b2=SECOND_UPLOAD)
    for _ in range(2):
        run("load")
    assert cells(lake) == EXPECTED_TRIP_COUNTS
    assert len(get_log_messages(lake, "b1")) == len(get_log_messages(lake, "b2")) == 8

    assert "Dogwood" in run(
        "sql", "SELECT region FROM facttrips_labelled WHERE datasource = 'web'"
    )
    run("catalog", "--buckets", 2)
    assert (
        count_rows(spark.table("trips.facttrips"))
        == count_rows(spark.table("trips.facttrips_clustered"))
        == count_rows(lake.fact.read())
    )
    assert count_rows(spark.table("control.trips_load")) == count_rows(lake.log.read())


def test_invalid_input_prints_error_and_exits_nonzero(lake, run, tmp_path):
    assert "absent.csv" in run("upload", tmp_path / "absent.csv", exit_code=1)
    assert "no file in" in run("load", "--batch-id", "absent", exit_code=1)


def test_adopt_repair_quarantine_and_rebuild(lake, run, data_dirs):
    run("adopt", data_dirs["odd"])
    run("repair")
    assert (
        lake.serving.read("dimregions")
        .groupBy("cdregion")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    land(lake, b1=FIRST_UPLOAD + "Elm,web,soon,x\n", b2=SECOND_UPLOAD)
    assert "bad_time" in run("quarantine", "--batch-id", "b1", "b2")
    run("rebuild")
    assert cells(lake) == EXPECTED_TRIP_COUNTS


def test_query_runs_on_exported_tables(spark, data_dirs, capsys):
    assert main(["query", "top_regions", data_dirs["small"]]) == 0
    assert "row_count" in capsys.readouterr().out
