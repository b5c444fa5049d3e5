"""Helpers for reading exported tables and creating the scratch lakes that queries write to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripstar.runtime import new_scratch_folder
from tripstar.schemas import (
    BATCHED_TRIP_SCHEMA,
    FACT_SCHEMA,
    LANDING_LINE_SCHEMA,
    REGIONS,
    REQUIRED_COLUMNS,
    SOURCES,
    STATUS_SCHEMA,
    UPLOAD_SCHEMA,
)
from tripstar.sources.lake import Lake
from tripstar.sources.raw import TripTable

EXPORTED_TABLES: dict[str, StructType] = {
    "trips": BATCHED_TRIP_SCHEMA,
    "raw_history": StructType(
        [BATCHED_TRIP_SCHEMA[name] for name in ("batch_id", *REQUIRED_COLUMNS)]
    ),
    "landing_lines": LANDING_LINE_SCHEMA,
    "dimregions": REGIONS.schema,
    "dimdatasources": SOURCES.schema,
    "facttrips": FACT_SCHEMA,
    "uploads": UPLOAD_SCHEMA,
    "trips_load": STATUS_SCHEMA,
}
STAR_TABLES = ("facttrips", "dimregions", "dimdatasources")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or folder ``<name>.parquet`` from ``data_dir``."""
    return spark.read.schema(EXPORTED_TABLES[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [table(spark, data_dir, name) for name in names]


def create_empty_lake(spark: SparkSession) -> Lake:
    return Lake(spark, new_scratch_folder(spark, "lake"))


def create_lake_from_export(
    spark: SparkSession, data_dir: str, *inherited: str, trips: str = "trips"
) -> Lake:
    """Create a lake with the exported ``trips`` as its raw layer, seeding its star schema with ``inherited`` tables."""
    raw = TripTable(table(spark, data_dir, trips))
    inherited_tables = {name: table(spark, data_dir, name) for name in inherited}
    return Lake(
        spark, new_scratch_folder(spark, "lake"), raw=raw, inherited=inherited_tables
    )
