"""Parquet tables with crash-safe updates.

Overwriting a directory with rows derived from it loses data if the job fails midway. New rows are therefore written
once to a staging directory and then renamed into place. The next writer completes any interrupted commit, and reads
fail until it does. Data written by an earlier run is archived under ``_retired`` and never deleted.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from tripstar.files import Folder
from tripstar.functions.times import day_key, month_key, week_start
from tripstar.operators.relational import join_null_safe
from tripstar.runtime import computed_once, to_parquet_bytes, create_small_df
from tripstar.sources.lock import Lease, exclusive

# The metadata file in the table directory, and the pending commit's manifest in the staging directory.
_NOTES, _PENDING = "_notes.json", "_pending.json"


class ChangeInProgress(RuntimeError):
    """Raised when reading a table that has an in-progress or interrupted commit."""


class Partitioning(NamedTuple):
    """A table's partition column and the integer expression that computes it."""

    name: str
    value: Column


def partition_by_month(time_col: str) -> Partitioning:
    return Partitioning("month", month_key(time_col))


def partition_by_week(time_col: str) -> Partitioning:
    return Partitioning("week", day_key(week_start(time_col)))


def partition_by_day(time_col: str) -> Partitioning:
    return Partitioning("day", day_key(time_col))


class _StagedChange(NamedTuple):
    """Commit manifest: the staging directory and the entries to replace or remove. "" denotes the whole table."""

    staged: str
    replaced: list[str]
    emptied: list[str]


class Table:
    """A Parquet table stored at ``parent / name``. Wrap writes in ``writing()`` if concurrent writers are possible.

    ``notes`` is a small JSON metadata object committed with the data, such as the ids of the batches it includes.

    ``inherited`` supplies initial rows stored elsewhere. They are read in place until the first write copies them into
    the table, so migrating a large table needs no separate write.
    """

    def __init__(
        self,
        parent: Folder,
        name: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
        inherited: DataFrame | None = None,
    ):
        self.spark = parent.spark
        self.name = name
        self.schema = schema
        self.folder = parent / name
        self._inherited = inherited
        self._partitioning = partitioning
        self._partition_columns = [partitioning.name] if partitioning else []
        self._staging = parent / f"_staging/{name}"
        self._retired = parent / f"_retired/{name}"
        self._lock = parent / f"_locks/{name}"
        self._lease: Lease | None = None
        self._own_files: dict[str, dict[str, float]] = {}

    def exists(self) -> bool:
        """Return whether the table has been written yet."""
        return self.folder.exists() or self._staging.exists(_PENDING)

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions. Files in other partitions are not listed."""
        if self._staging.exists(_PENDING):
            raise ChangeInProgress(
                f"{self.name} is being changed; if that has stopped, the next writer finishes it"
            )
        if self.folder.exists():
            names = (
                [""]
                if partitions is None
                else filter(self.folder.exists, map(self._partition_folder, partitions))
            )
            paths = [(self.folder / name).path for name in names]
            return (
                self.spark.read.schema(self.schema)
                .parquet(*paths)
                .select(*self.schema.names)
            )
        if self._inherited is None:
            return create_small_df(self.spark, [], self.schema)
        df = self._inherited.select(*self.schema.names)
        return (
            df
            if partitions is None
            else df.filter(self._partitioning.value.isin(list(partitions)))
        )

    def notes(self) -> dict:
        """Return the metadata as of the latest commit, even if that commit is still pending."""
        change = self._pending()
        folders = (
            [self._staging / change.staged, self.folder] if change else [self.folder]
        )
        return next(
            (
                notes
                for folder in folders
                if (notes := folder.read_json(_NOTES)) is not None
            ),
            {},
        )

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values of ``df``."""
        return [
            row[0] for row in df.select(self._partitioning.value).distinct().collect()
        ]

    @contextmanager
    def writing(self) -> Iterator["Table"]:
        """Acquire the exclusive write lock and complete any commit left pending by a previous writer."""
        with exclusive(self._lock) as lease:
            self._lease = lease
            try:
                if change := self._pending():
                    self._install(change)
                    (self._staging / _PENDING).move_to(
                        self._retired / change.staged / _PENDING
                    )
                yield self
            finally:
                self._lease = None

    def create_if_absent(self, df: DataFrame, notes: dict | None = None) -> bool:
        """Create the table from ``df`` if it does not exist, and return whether it was created."""
        if self.exists():
            return False
        (self._staging / self._stage(df, notes)).move_to(self.folder)
        return True

    def append(self, df: DataFrame, notes: dict | None = None) -> None:
        """Append rows without modifying existing data files, then replace the metadata if ``notes`` is given.

        This is not atomic: a failure can leave a partial append. An empty append leaves no empty file behind.
        """
        if not self.exists():
            self.create_if_absent(self.read().unionByName(df), notes)
            return
        if self._partitioning:
            self._write(self._arranged(df), self.folder, "append")
        else:
            staging_dir = self._staging / self._stage(df)
            for name in filter(staging_dir.has_rows, staging_dir.data_files()):
                (staging_dir / name).move_to(self.folder / name)
            staging_dir.remove()
        if notes is not None:
            self._rewrite(df.limit(0), [], notes)

    def replace(self, df: DataFrame, notes: dict | None = None) -> None:
        """Overwrite all rows, and the metadata if ``notes`` is given. ``df`` may be derived from this table."""
        if not self.create_if_absent(df, notes):
            self._rewrite(df, None, self.notes() if notes is None else notes)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        notes: dict | None = None,
        source_df: DataFrame | None = None,
    ) -> list[int] | None:
        """Rewrite the affected partitions with ``merge_fn(existing_df, updates_df)``. Other partitions are not read.

        Return the affected partitions, or None if the table did not exist and was written in full. They are taken from
        ``source_df``, which must cover the same partitions as the updates. If it is omitted, ``updates_df`` is
        materialized first and used instead.
        """
        if not self.exists():
            self.create_if_absent(merge_fn(self.read(), updates_df), notes)
            return None
        if source_df is None:
            with computed_once(updates_df) as materialized_df:
                return self.merge(materialized_df, merge_fn, notes, materialized_df)
        partitions = self.partitions_of(source_df)
        self._rewrite(merge_fn(self.read(partitions), updates_df), partitions, notes)
        return partitions

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> list[int] | None:
        """Upsert ``df`` on ``keys`` using ``merge``. The keys must determine the partition.

        ``df`` is evaluated only once, as required for a micro-batch of a stateful stream.
        """

        def replace_matches(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return join_null_safe(
                existing_df, updates_df.select(*keys), keys, "left_anti"
            ).unionByName(updates_df)

        return self.merge(df, replace_matches)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` without staging. Use only for data that a retry can recompute."""
        self._write(
            self._arranged(df),
            self.folder,
            "overwrite",
            partitionOverwriteMode="dynamic",
        )

    def _rewrite(
        self, df: DataFrame, partitions: list[int] | None, notes: dict | None
    ) -> None:
        staging_id = self._stage(df, notes)
        change = _StagedChange(staging_id, [""], [])
        if partitions is not None:
            staged_entries = (self._staging / staging_id).data_files()
            emptied = sorted(
                set(map(self._partition_folder, partitions)).difference(staged_entries)
            )
            change = _StagedChange(
                staging_id,
                staged_entries if notes is None else [*staged_entries, _NOTES],
                emptied,
            )
        self._staging.publish(_PENDING, json.dumps(change).encode())
        self._install(change)
        self._own_files |= {
            entry: (self.folder / entry).modification_times()
            for entry in change.replaced
        }
        self._staging.remove(_PENDING)
        self._staging.remove(staging_id)

    def _stage(self, df: DataFrame, notes: dict | None = None) -> str:
        """Write ``df`` to a new staging directory and return its name. The directory is removed on failure."""
        staging_id = uuid.uuid4().hex
        try:
            self._write(self._arranged(df), self._staging / staging_id, "errorifexists")
            if notes is not None:
                (self._staging / staging_id).write_text(_NOTES, json.dumps(notes))
            self._confirm_lease()
        except BaseException:
            self._staging.remove(staging_id)
            raise
        return staging_id

    def _pending(self) -> _StagedChange | None:
        fields = self._staging.read_json(_PENDING)
        return fields and _StagedChange(*fields)

    def _install(self, change: _StagedChange) -> None:
        """Move staged entries into the table, skipping any that a previous attempt already moved."""
        staging_dir = self._staging / change.staged
        for entry in change.emptied:
            self._vacate(entry, change)
        for entry in filter(staging_dir.exists, change.replaced):
            self._vacate(entry, change)
            (staging_dir / entry).move_to(self.folder / entry)

    def _vacate(self, entry: str, change: _StagedChange) -> None:
        """Delete an entry if this instance wrote it (e.g. in a running stream); otherwise archive it."""
        current = self.folder / entry
        if (
            entry in self._own_files
            and self._own_files.pop(entry) == current.modification_times()
        ):
            current.remove()
        elif current.exists():
            current.move_to(self._retired / change.staged / entry)

    def _confirm_lease(self) -> None:
        if self._lease:
            self._lease.confirm()

    def _partition_folder(self, partition: int) -> str:
        return f"{self._partitioning.name}={partition}"

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` to write few files per partition. Large partitions are split across tasks."""
        df = df.select(*self.schema.names)
        if self._partitioning:
            df = df.withColumn(*self._partitioning)
        return df.hint("rebalance", *self._partition_columns)

    def _write(self, df: DataFrame, folder: Folder, mode: str, **options: str) -> None:
        df.write.mode(mode).options(**options).partitionBy(
            *self._partition_columns
        ).parquet(folder.path)


class AppendOnlyTable:
    """An append-only table that supports concurrent writers.

    Each append gets its own file or subdirectory, because Spark jobs writing to one directory share its ``_temporary``.
    """

    def __init__(self, folder: Folder, schema: StructType):
        self.folder = folder
        self.schema = schema

    def append(self, df: DataFrame, delivery: str | None = None) -> None:
        """Append rows. Reusing a ``delivery`` id overwrites the earlier append, which makes retries idempotent."""
        folder = self.folder / (delivery or uuid.uuid4().hex)
        df.select(*self.schema.names).write.mode("overwrite").parquet(folder.path)

    def record(self, rows: Iterable[tuple]) -> None:
        """Append a few bookkeeping rows. This runs no Spark job, so it works even while executors are failing."""
        self.folder.publish(
            f"{uuid.uuid4().hex}.parquet", to_parquet_bytes(rows, self.schema)
        )

    def read(self) -> DataFrame:
        spark = self.folder.spark
        if not self.folder.exists():
            return create_small_df(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(
            self.folder.path, recursiveFileLookup=True
        )
