"""The raw layer: all records and columns of every upload, retained in a typed, columnar format for reprocessing."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tripstar.files import Folder
from tripstar.runtime import run_in_parallel, to_parquet_bytes, create_small_df
from tripstar.schemas import REQUIRED_COLUMNS
from tripstar.sources.batches import (
    BatchFolders,
    BatchGroup,
    partition_by_batch,
    to_standard_trips,
    group_batches_by_layout,
)


class RawBatches:
    """Raw batches with arbitrary schemas, exposed as ``trips`` in the standard schema plus ``batch_id``.

    ``columns`` maps each batch id to the lowercase names of the columns actually present in that batch.
    """

    def __init__(self, spark: SparkSession, groups: Sequence[BatchGroup]):
        self.trips = to_standard_trips(spark, groups)
        self.columns: dict[str, set[str]] = {}
        for group in groups:
            self.columns |= dict.fromkeys(
                group.batch_ids, {field.name.lower() for field in group.fields}
            )

    def only(self, batch_ids: Sequence[str]) -> DataFrame:
        """Return the trips in the given batches."""
        return BatchGroup(list(self.columns), self.trips).only(batch_ids).rows

    def complete(self) -> list[str]:
        """Return the ids of batches that have all required columns."""
        return [
            batch_id
            for batch_id, names in self.columns.items()
            if names.issuperset(REQUIRED_COLUMNS)
        ]


class RawLayer(ABC):
    """The source layer from which the star schema is loaded."""

    spark: SparkSession

    @abstractmethod
    def batch_ids(self) -> list[str]:
        """Return all batch ids in sorted order."""

    @abstractmethod
    def read(self, batch_ids: Sequence[str]) -> list[BatchGroup]:
        """Read the given batches with their stored schemas, skipping any that don't exist."""

    @abstractmethod
    def write(self, *groups: BatchGroup) -> None:
        """Overwrite only the given batches."""

    def holds(self, batch_id: str) -> bool:
        return batch_id in self.batch_ids()

    def open(self, batch_ids: Sequence[str]) -> RawBatches:
        """Read the given batches in the standard trip schema, skipping any that don't exist."""
        return RawBatches(self.spark, self.read(batch_ids))

    def open_written(self, groups: Sequence[BatchGroup]) -> RawBatches:
        """Like ``open``, for batches just written from ``groups``, whose schemas are already known."""
        return self.open([batch_id for group in groups for batch_id in group.batch_ids])

    def store(self, trips: DataFrame) -> list[str]:
        """Write trips partitioned by ``batch_id`` and return the batch ids. The input may be in any order."""
        group = partition_by_batch(trips)
        self.write(group)
        return group.batch_ids


class ParquetBatches(BatchFolders, RawLayer):
    """One Parquet folder per batch, each with its own schema. An empty batch is stored as a file with no rows."""

    def read(self, batch_ids: Sequence[str]) -> list[BatchGroup]:
        def read_group(group_batch_ids: list[str]) -> BatchGroup:
            return self._scan(
                self.spark.read.parquet(
                    self.batch_folder(group_batch_ids[0]).path
                ).schema.fields,
                group_batch_ids,
            )

        return run_in_parallel(
            self.spark,
            read_group,
            group_batches_by_layout(
                self._peek(batch_ids, Folder.parquet_layout)
            ).values(),
        )

    def write(self, *groups: BatchGroup) -> None:
        batch_ids = (batch_id for group in groups for batch_id in group.batch_ids)
        old_files = {
            batch_id: self._files(batch_id)
            for batch_id in filter(self.holds, batch_ids)
        }
        run_in_parallel(self.spark, self._swap_in, groups)

        # Dynamic partition overwrite skips empty batches, so their folders are either missing or contain stale files.
        for group in groups:
            schema = StructType(group.fields)
            for batch_id in group.batch_ids:
                if not self.holds(batch_id):
                    self.batch_folder(batch_id).publish(
                        "empty.parquet", to_parquet_bytes([], schema)
                    )
                elif (
                    batch_id in old_files
                    and self._files(batch_id) == old_files[batch_id]
                ):
                    create_small_df(self.spark, [], schema).write.parquet(
                        self.batch_folder(batch_id).path, "overwrite"
                    )

    def open_written(self, groups: Sequence[BatchGroup]) -> RawBatches:
        scans = run_in_parallel(
            self.spark, lambda group: self._scan(group.fields, group.batch_ids), groups
        )
        return RawBatches(self.spark, scans)

    def _swap_in(self, group: BatchGroup) -> None:
        """Overwrite the partitions of non-empty batches, committing only after all tasks succeed."""
        writer = group.rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("batch_id").parquet(self.folder.path)

    def _files(self, batch_id: str) -> list[str]:
        return self.batch_folder(batch_id).data_files()

    def _scan(
        self, fields: Sequence[StructField], batch_ids: Sequence[str]
    ) -> BatchGroup:
        return self._load(self.spark.read.format("parquet"), fields, batch_ids)


class TripTable(RawLayer):
    """An existing table of trips with a ``batch_id`` column, used in place as a read-only raw layer."""

    def __init__(self, trips: DataFrame):
        self.spark = trips.sparkSession
        self._trips = trips

    def batch_ids(self) -> list[str]:
        return self._all.batch_ids

    def read(self, batch_ids: Sequence[str]) -> list[BatchGroup]:
        return [self._all.only(batch_ids)]

    def write(self, *groups: BatchGroup) -> None:
        raise PermissionError(
            "a table of trips that stands in for the raw layer is read-only"
        )

    @cached_property
    def _all(self) -> BatchGroup:
        batch_id_rows = self._trips.select("batch_id").distinct().collect()
        return BatchGroup(sorted(row.batch_id for row in batch_id_rows), self._trips)
