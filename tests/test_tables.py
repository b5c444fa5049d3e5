"""Tests for table storage, including crash recovery and concurrent writers."""

import os
import threading
import time
from pathlib import Path

import pytest

from tests.building import at
from tests.comparing import count_rows
from tripstar.files import Folder
from tripstar.operators.facts import add_counts, subtract_counts
from tripstar.runtime import run_in_parallel, create_small_df
from tripstar.schemas import FACT_GRAIN, FACT_SCHEMA
from tripstar.sources.lock import Lease, LeaseLost, exclusive
from tripstar.sources.tables import (
    ChangeInProgress,
    AppendOnlyTable,
    Table,
    partition_by_month,
)

JANUARY = ("r", "s", at("2024-01-01"))
FEBRUARY = ("r", "s", at("2024-02-01"))
UNDATED = (None, None, None)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@pytest.fixture
def counts(spark):
    return lambda counts_by_key: create_small_df(
        spark, [(*key, count) for key, count in counts_by_key.items()], FACT_SCHEMA
    )


@pytest.fixture
def table(folder, counts):
    fact_table = Table(folder, "fact", FACT_SCHEMA, partition_by_month("datetime"))
    with fact_table.writing():
        assert fact_table.create_if_absent(
            counts({JANUARY: 1, FEBRUARY: 2}), {"first": True}
        )
    return fact_table


def files(table, partition=""):
    return sorted(Path(table.folder.path, partition).rglob("*.parquet"))


def test_missing_table_reads_as_empty(folder):
    missing_table = Table(folder, "absent", FACT_SCHEMA)
    assert (
        missing_table.read().schema,
        missing_table.read().count(),
        missing_table.notes(),
    ) == (FACT_SCHEMA, 0, {})


def test_create_if_absent_is_noop_for_existing_table(table, counts):
    assert not table.create_if_absent(counts({UNDATED: 9}))
    assert count_rows(table.read()) == count_rows(counts({JANUARY: 1, FEBRUARY: 2}))


def test_merge_rewrites_only_affected_partitions_and_cleans_up_staging(
    spark, table, counts, tmp_path
):
    january_files = files(table, "month=202401")
    table.merge(counts({FEBRUARY: 5, UNDATED: 1}), add_counts)
    parquet_df = spark.read.parquet(table.folder.path).drop("month")
    assert count_rows(parquet_df) == count_rows(
        counts({JANUARY: 1, FEBRUARY: 7, UNDATED: 1})
    )
    assert january_files and files(table, "month=202401") == january_files
    assert table.notes() == {"first": True}
    assert not list((tmp_path / "_staging/fact").iterdir())


def test_inherited_rows_are_read_in_place_and_copied_on_first_write(folder, counts):
    seeded_table = Table(
        folder,
        "heir",
        FACT_SCHEMA,
        partition_by_month("datetime"),
        inherited=counts({JANUARY: 1, FEBRUARY: 2}),
    )
    assert (
        count_rows(seeded_table.read([202402])) == count_rows(counts({FEBRUARY: 2}))
        and not seeded_table.exists()
    )
    for _ in range(2):
        seeded_table.merge(counts({FEBRUARY: 5}), add_counts)
    assert count_rows(
        Table(folder, "heir", FACT_SCHEMA, partition_by_month("datetime")).read()
    ) == count_rows(counts({JANUARY: 1, FEBRUARY: 12}))


def test_read_lists_only_requested_partitions(table):
    assert all(
        "month=202402" in path for path in table.read([202402, 202403]).inputFiles()
    )
    assert table.read([202403]).count() == 0


def test_merge_can_empty_a_partition(table, counts):
    table.merge(counts({FEBRUARY: 2}), subtract_counts)
    assert count_rows(table.read()) == count_rows(counts({JANUARY: 1}))


def test_upsert_matches_null_keys(table, counts):
    for count in (3, 4):
        table.upsert(counts({UNDATED: count, JANUARY: count}), FACT_GRAIN)
    assert count_rows(table.read()) == count_rows(
        counts({JANUARY: 4, FEBRUARY: 2, UNDATED: 4})
    )


def test_table_can_be_replaced_with_a_subset_of_itself(table, counts):
    table.replace(table.read().filter("count_trips = 2"))
    assert (count_rows(table.read()), table.notes()) == (
        count_rows(counts({FEBRUARY: 2})),
        {"first": True},
    )


def test_empty_append_adds_no_files(folder, counts):
    unpartitioned_table = Table(folder, "flat", FACT_SCHEMA)
    unpartitioned_table.append(counts({JANUARY: 1}))
    files_before = files(unpartitioned_table)
    unpartitioned_table.append(counts({}))
    assert files(unpartitioned_table) == files_before


def test_partially_staged_write_is_not_committed(table, counts, monkeypatch):
    def crash(*_):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "publish", crash)
        table.merge(counts({JANUARY: 10}), add_counts, {"second": True})
    with table.writing():
        assert (count_rows(table.read()), table.notes()) == (
            count_rows(counts({JANUARY: 1, FEBRUARY: 2})),
            {"first": True},
        )


@pytest.mark.parametrize(
    ("whole", "renames"), [(False, n) for n in range(1, 6)] + [(True, 1), (True, 2)]
)
def test_interrupted_commit_rejects_reads_until_next_writer_completes_it(
    table, counts, monkeypatch, whole, renames
):
    original_move = Folder.move_to
    allowed_renames = iter(range(renames))

    def move_or_crash(source, target):
        if next(allowed_renames, None) is None:
            raise SimulatedCrash
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "move_to", move_or_crash)
        if whole:
            table.replace(counts({JANUARY: 11}), {"second": True})
        else:
            table.merge(
                counts({JANUARY: -10, FEBRUARY: 2}), subtract_counts, {"second": True}
            )
    assert table.exists() and table.notes() == {"second": True}
    with pytest.raises(ChangeInProgress):
        table.read()
    with table.writing():
        assert (count_rows(table.read()), table.notes()) == (
            count_rows(counts({JANUARY: 11})),
            {"second": True},
        )
        table.merge(counts({JANUARY: 100}), add_counts)
    assert count_rows(table.read()) == count_rows(counts({JANUARY: 111}))


def test_merge_writes_once_and_deletes_only_files_from_the_same_run(
    folder, table, counts, monkeypatch, tmp_path
):
    previous_run_files = [file.name for file in files(table, "month=202401")]
    reopened_table = Table(folder, "fact", FACT_SCHEMA, partition_by_month("datetime"))
    original_write = Table._write
    writes = []
    monkeypatch.setattr(
        Table, "_write", lambda *args: writes.append(original_write(*args))
    )
    for _ in range(3):
        reopened_table.merge(counts({JANUARY: 1}), add_counts)
    assert len(writes) == 3 and count_rows(table.read()) == count_rows(
        counts({JANUARY: 4, FEBRUARY: 2})
    )
    assert [
        file.name for file in (tmp_path / "_retired").rglob("*.parquet")
    ] == previous_run_files


def test_append_only_table_supports_concurrent_appends_and_idempotent_retries(
    spark, folder, counts
):
    append_only_table = AppendOnlyTable(folder / "journal", FACT_SCHEMA)
    assert append_only_table.read().count() == 0
    run_in_parallel(
        spark,
        lambda count: append_only_table.append(counts({JANUARY: count})),
        range(8),
    )
    for _ in range(2):
        append_only_table.append(counts({JANUARY: 8}), delivery="retried")
    assert sorted(
        row.count_trips for row in append_only_table.read().collect()
    ) == list(range(9))


def test_lock_enforces_mutual_exclusion(spark, folder):
    critical_section = threading.Lock()

    def hold_lock(_):
        with exclusive(folder):
            assert critical_section.acquire(blocking=False)
            time.sleep(0.02)
            critical_section.release()

    run_in_parallel(spark, hold_lock, range(16))
    assert folder.names() == []


def test_lease_is_renewed_while_lock_is_held(folder):
    acquired = threading.Event()

    def acquire_lock():
        with exclusive(folder, lease_seconds=1):
            acquired.set()

    competing_thread = threading.Thread(target=acquire_lock)
    with exclusive(folder, lease_seconds=1):
        competing_thread.start()
        assert not acquired.wait(2.5)
    competing_thread.join()
    assert acquired.is_set()


def test_writer_with_expired_lease_cannot_commit(table, counts, monkeypatch):
    monkeypatch.setattr(
        "tripstar.sources.tables.exclusive",
        lambda folder: exclusive(folder, lease_seconds=0.001),
    )
    monkeypatch.setattr(Lease, "renew_until", lambda *_: None)
    with pytest.raises(LeaseLost), table.writing():
        table.merge(counts({JANUARY: 10}), add_counts)
    with table.writing():
        assert count_rows(table.read()) == count_rows(counts({JANUARY: 1, FEBRUARY: 2}))


def test_stale_lock_file_does_not_block_acquisition(folder, tmp_path):
    (tmp_path / "dead").touch()
    os.utime(tmp_path / "dead", (0, time.time() - 3600))
    with exclusive(folder):
        assert "dead" in folder.names()
