"""Storage layers partitioned by batch ID."""

import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple, TypeVar
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tripstar.files import Folder
from tripstar.functions.columns import quoted_name
from tripstar.operators.relational import union_all
from tripstar.operators.trips import conform_to_schema
from tripstar.runtime import MAX_THREADS, create_small_df
from tripstar.schemas import BATCHED_TRIP_SCHEMA, TEXT

Layout = TypeVar("Layout", bound=Hashable)

# Spark's partition path conventions: the characters it percent-encodes and its placeholder for an empty value.
_ESCAPED_CHARS_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_PREFIX = "batch_id="


class BatchGroup(NamedTuple):
    """Batches that share a schema, and their rows with a ``batch_id`` column. A batch may be empty."""

    batch_ids: list[str]
    rows: DataFrame

    @property
    def fields(self) -> list[StructField]:
        """The fields stored in the data files, excluding the ``batch_id`` partition column."""
        return [field for field in self.rows.schema if field.name != "batch_id"]

    def only(self, batch_ids: Iterable[str]) -> "BatchGroup":
        """Return this group filtered to the given batch IDs."""
        requested_ids = set(batch_ids)
        matched_ids = [
            batch_id for batch_id in self.batch_ids if batch_id in requested_ids
        ]
        return (
            self
            if matched_ids == self.batch_ids
            else BatchGroup(
                matched_ids, self.rows.filter(F.col("batch_id").isin(matched_ids))
            )
        )


def group_batches_by_layout(layouts: Mapping[str, Layout]) -> dict[Layout, list[str]]:
    """Group batch IDs by layout, so any number of batches with the same layout can share Spark jobs."""
    groups = defaultdict(list)
    for batch_id, layout in layouts.items():
        groups[layout].append(batch_id)
    return dict(groups)


def partition_by_batch(df: DataFrame) -> BatchGroup:
    """Prepare arbitrarily ordered rows for a write partitioned by ``batch_id``.

    Each task writes one file per batch in its partition. Rows are rebalanced only if this would produce many small
    files. Rebalancing still splits a large batch across tasks.
    """
    batch_stats = (
        df.select("batch_id", F.spark_partition_id().alias("task"))
        .groupBy("batch_id")
        .agg(
            F.approx_count_distinct("task").alias("files"),
            F.max("task").alias("last_task"),
        )
        .collect()
    )
    file_count_if_sorted = len(batch_stats) + max(
        (batch.last_task for batch in batch_stats), default=0
    )
    if sum(batch.files for batch in batch_stats) > 2 * file_count_if_sorted:
        df = df.hint("rebalance", "batch_id")
    return BatchGroup(sorted(batch.batch_id for batch in batch_stats), df)


def to_standard_trips(
    spark: SparkSession,
    groups: Iterable[BatchGroup],
    **derived_columns: Callable[[DataFrame], Column],
) -> DataFrame:
    """Conform all groups to the trip schema and union them, computing ``derived_columns`` from their source columns."""
    dfs = [group.rows for group in groups] or [
        create_small_df(spark, [], BATCHED_TRIP_SCHEMA)
    ]
    return union_all(
        conform_to_schema(
            df, *(derive(df).alias(name) for name, derive in derived_columns.items())
        )
        for df in dfs
    )


class BatchFolders:
    """A folder with one Hive-style ``batch_id=<id>`` partition per batch."""

    def __init__(self, folder: Folder):
        self.spark = folder.spark
        self.folder = folder

    def batch_ids(self) -> list[str]:
        """Return all batch IDs in sorted order."""
        partition_values = (
            name.removeprefix(_PARTITION_PREFIX)
            for name in self.folder.names()
            if name.startswith(_PARTITION_PREFIX)
        )
        return sorted(
            "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)
            for value in partition_values
        )

    def holds(self, batch_id: str) -> bool:
        """Check whether a batch exists without listing all partitions."""
        return self.batch_folder(batch_id).exists()

    def batch_folder(self, batch_id: str) -> Folder:
        return self.folder / (
            _PARTITION_PREFIX
            + (
                _ESCAPED_CHARS_PATTERN.sub(
                    lambda match: f"%{ord(match[0]):02X}", batch_id
                )
                or _HIVE_DEFAULT_PARTITION
            )
        )

    def _peek(
        self, batch_ids: Sequence[str], read_layout: Callable[[Folder, str], Layout]
    ) -> dict[str, Layout]:
        """Map each batch ID to ``read_layout(folder, first_file)``, skipping batches with no data files."""

        def read_batch_layout(batch_id: str) -> Layout | None:
            folder = self.batch_folder(batch_id)
            files = folder.data_files()
            return read_layout(folder, files[0]) if files else None

        with ThreadPoolExecutor(MAX_THREADS) as pool:
            layouts = zip(batch_ids, pool.map(read_batch_layout, batch_ids))
            return {
                batch_id: layout for batch_id, layout in layouts if layout is not None
            }

    def _load(
        self,
        reader: DataFrameReader,
        fields: Sequence[StructField],
        batch_ids: Sequence[str],
    ) -> BatchGroup:
        """Read only the given batches. Declare ``batch_id`` as a string so Spark doesn't infer ``007`` as a number."""
        schema = StructType([StructField("batch_id", TEXT), *fields])
        if not batch_ids:
            return BatchGroup([], create_small_df(self.spark, [], schema))
        paths = [self.batch_folder(batch_id).path for batch_id in batch_ids]
        df = reader.schema(schema).option("basePath", self.folder.path).load(paths)
        select_exprs = [
            "coalesce(batch_id, '') AS batch_id",
            *(quoted_name(field.name) for field in fields),
        ]
        return BatchGroup(list(batch_ids), df.selectExpr(*select_exprs))
