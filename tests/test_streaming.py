"""Streaming tests for late data, restarts and micro-batches replayed after their output was written."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    EXPECTED_TRIP_COUNTS,
    FIRST_UPLOAD,
    SECOND_UPLOAD,
    at,
    cells,
    get_log_messages,
    make_trip,
)
from tests.comparing import count_rows
from tripstar.runtime import create_small_df
from tripstar.schemas import BATCHED_TRIP_SCHEMA, STATUS_SCHEMA, TEXT, make_schema
from tripstar.streaming import arrivals, status, trips

START = "Running Fact Layer"
SUCCESS = "Fact Layer runs successfully!"


@pytest.fixture
def run_twice(monkeypatch):
    """Return a function that fails a stream just after it writes a micro-batch, then restarts it to force a replay."""

    def failing_start(stream, checkpoint, on_batch, every):
        def write_and_fail(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            raise RuntimeError("stopped before the checkpoint")

        return arrivals.start(stream, checkpoint, write_and_fail, every)

    def run_with_replay(start_query):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="before the checkpoint"
        ):
            patch.setattr(trips, "start", failing_start)
            patch.setattr(status, "start", failing_start)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run_with_replay


@pytest.fixture
def deliver(spark, tmp_path, run_twice):
    def append_and_process(job, schema, *rows):
        input_dir = str(tmp_path / "inbox")
        create_small_df(spark, rows, schema).write.mode("append").parquet(input_dir)
        run_twice(
            lambda: job.start(arrivals.read_file_stream(spark, input_dir, schema))
        )
        return count_rows(job.read())

    return append_and_process


def test_incoming_csv_files_are_loaded_exactly_once(spark, lake, folder, run_twice):
    input_dir = folder / "inbox"
    schema = make_schema(region=TEXT, datasource=TEXT, datetime=TEXT, extra=TEXT)
    for name, text in (("first.csv", FIRST_UPLOAD), ("second.csv", SECOND_UPLOAD)):
        input_dir.write_text(name, text)
        run_twice(
            lambda: trips.load_star(
                arrivals.read_file_stream(spark, input_dir.path, schema, "csv"), lake
            )
        )
    assert cells(lake) == EXPECTED_TRIP_COUNTS
    assert lake.raw.open(lake.raw.batch_ids()).trips.count() == 11
    assert get_log_messages(lake, lake.raw.batch_ids()[-1])[-1] == SUCCESS
    assert lake.fact.notes() == {"stream-0000000000": ["counted", 2]}


def test_weekly_average_counts_each_fact_key_once_across_micro_batches(folder, deliver):
    job = trips.WeeklyAverage(folder / "job")
    week = date(2024, 1, 1)
    hourly_trips = [
        make_trip(time=f"2024-01-0{day} {hour:02d}:00")
        for day in range(1, 8)
        for hour in range(24)
    ]
    assert deliver(
        job, BATCHED_TRIP_SCHEMA, *hourly_trips, make_trip(region="Birch")
    ) == count_rows([("alder", week, 168, 168, 1.0), ("birch", week, 1, 1, 1.0)])
    assert deliver(
        job, BATCHED_TRIP_SCHEMA, *hourly_trips, make_trip(region=None, time=None)
    ) == count_rows(
        [
            ("alder", week, 336, 168, 2.0),
            ("birch", week, 1, 1, 1.0),
            (None, None, 1, 1, 1.0),
        ]
    )


def test_duplicates_are_dropped_after_restart(folder, deliver):
    job = trips.TripDeduplicator(folder / "job")
    null_trip = (None,) * 7
    assert deliver(
        job, BATCHED_TRIP_SCHEMA, make_trip(), make_trip(), ("b1", *null_trip)
    ) == count_rows([make_trip()[1:], null_trip])
    assert deliver(
        job,
        BATCHED_TRIP_SCHEMA,
        make_trip("b2"),
        ("b2", *null_trip),
        make_trip("b2", "alder"),
    ) == count_rows([make_trip()[1:], null_trip, make_trip(region="alder")[1:]])


def test_backlog_is_processed_in_multiple_micro_batches(spark, folder):
    job = trips.TripDeduplicator(folder / "job")
    input_dir = (folder / "inbox").path
    for region in ("Alder", "Birch", "Alder"):
        create_small_df(
            spark, [make_trip(region=region)], BATCHED_TRIP_SCHEMA
        ).write.mode("append").parquet(input_dir)
    query = job.start(
        arrivals.read_file_stream(
            spark, input_dir, BATCHED_TRIP_SCHEMA, bytes_per_batch=1
        )
    )
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    assert count_rows(job.read().select("region")) == count_rows(
        [("Alder",), ("Birch",)]
    )
    assert all(spark.conf.get(name, None) is None for name in arrivals.STATE_STORE_CONF)


@pytest.mark.parametrize(
    "job_class", [status.LoadStatus, status.StageDurations, status.StalledRuns]
)
def test_state_is_updated_once_per_micro_batch(spark, folder, job_class):
    job = job_class(folder / "job")
    input_dir = (folder / "inbox").path
    for run_id in "ab":
        rows = [(run_id, at("2024-01-01"), START), (run_id, at("2024-01-02"), SUCCESS)]
        create_small_df(spark, rows, STATUS_SCHEMA).write.mode("append").parquet(
            input_dir
        )
        query = job.start(arrivals.read_file_stream(spark, input_dir, STATUS_SCHEMA))
        query.awaitTermination()
        assert query.lastProgress.stateOperators[0].numRowsUpdated == 1


def test_late_event_does_not_overwrite_newer_status(folder, deliver):
    job = status.LoadStatus(folder / "job")
    earlier = at("2024-01-01")
    later = at("2024-06-01")
    deliver(job, STATUS_SCHEMA, ("a", later, SUCCESS), ("b", earlier, START))
    assert deliver(job, STATUS_SCHEMA, ("a", earlier, START)) == count_rows(
        [("a", later, SUCCESS, earlier), ("b", earlier, START, earlier)]
    )


def test_success_event_is_buffered_until_start_event_arrives(folder, deliver):
    job = status.StageDurations(folder / "job")
    started_at = at("2024-01-01")
    finished_at = at("2024-01-01 00:00:01.5")
    assert deliver(job, STATUS_SCHEMA, ("a", finished_at, SUCCESS)) == count_rows([])
    assert deliver(job, STATUS_SCHEMA, ("a", started_at, START)) == count_rows(
        [("a", "fact", started_at, finished_at, 1.5)]
    )


def test_stalled_run_is_flagged_after_timeout_and_cleared_by_late_success(
    folder, deliver
):
    job = status.StalledRuns(folder / "job")
    started_at = at("2024-01-01")
    assert deliver(
        job,
        STATUS_SCHEMA,
        ("a", started_at, START),
        ("b", started_at, START),
        ("c", at("2024-01-03"), SUCCESS),
    ) == count_rows([])
    stalled_runs = [(run_id, started_at, START, 2880) for run_id in "ab"]
    assert deliver(
        job, STATUS_SCHEMA, ("d", at("2024-01-03 00:00:00.000001"), SUCCESS)
    ) == count_rows(stalled_runs)
    assert deliver(
        job, STATUS_SCHEMA, ("a", at("2023-12-31"), SUCCESS), ("c", started_at, START)
    ) == count_rows(stalled_runs[1:])


def test_updates_do_not_rewrite_existing_files_until_compaction(
    folder, deliver, tmp_path
):
    job = status.LoadStatus(folder / "job", compact_every=2)
    expected = {}
    file_sets = []
    for day in (1, 2, 3):
        rows = [
            (f"run {i}", at(f"2024-01-0{day}"), START)
            for i in range(50 * day, 50 * day + 100)
        ]
        deliver(job, STATUS_SCHEMA, *rows)
        expected |= {run_id: timestamp for run_id, timestamp, _ in rows}
        assert count_rows(job.read().select("hashid", "datetime")) == count_rows(
            expected.items()
        )
        file_sets.append(set(tmp_path.glob("job/changes/*/*.parquet")))
    assert (
        file_sets[0] < file_sets[1]
        and file_sets[0].isdisjoint(file_sets[2])
        and file_sets[1] - file_sets[0] < file_sets[2]
    )
