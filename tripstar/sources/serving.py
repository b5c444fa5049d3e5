"""The serving layer: copies of warehouse tables for downstream queries, stored as Parquet or in a ``Database``."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.files import Folder


class ServingLayer(Protocol):
    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the serving copy of ``table`` with ``df``."""

    def read(self, table: str) -> DataFrame:
        """Read the serving copy of ``table``."""


@dataclass(frozen=True)
class ParquetServingLayer:
    """Serving tables stored in Parquet folders named ``table=<name>``, for a lake without a database.

    Each table is written as a partition so that Spark keeps the old data in place until the write completes.
    """

    folder: Folder

    def replace(self, table: str, df: DataFrame) -> None:
        table_folder = self._copy_of(table)
        old_files = table_folder.data_files()
        writer = df.withColumn("table", F.lit(table)).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.folder.path, "overwrite", partitionBy="table")
        if (
            table_folder.data_files() == old_files
        ):  # Dynamic partition overwrite is a no-op for an empty DataFrame.
            df.limit(0).write.parquet(table_folder.path, "overwrite")

    def read(self, table: str) -> DataFrame:
        return self.folder.spark.read.parquet(self._copy_of(table).path)

    def _copy_of(self, table: str) -> Folder:
        return self.folder / f"table={table}"
