"""Access to all layers of a warehouse under a single root path."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tripstar.files import Folder
from tripstar.functions.times import day_of, week_keys
from tripstar.schemas import (
    BATCHED_TRIP_SCHEMA,
    CORRECTION_SCHEMA,
    DIMENSIONS,
    FACT_SCHEMA,
    FACT_TABLE,
    REGIONS,
    REPLACED_KEY_SCHEMA,
    SOURCES,
    STATUS_SCHEMA,
    STATUS_TABLE,
    UPLOAD_SCHEMA,
)
from tripstar.sources.database import Database
from tripstar.sources.landing import LandingZone
from tripstar.sources.ledger import BatchLedger
from tripstar.sources.raw import ParquetBatches, RawLayer
from tripstar.sources.serving import ParquetServingLayer, ServingLayer
from tripstar.sources.tables import (
    AppendOnlyTable,
    Table,
    partition_by_day,
    partition_by_week,
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, for batch ids and status timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


class Lake:
    """The tables under ``root``, each created on first write.

    If ``database`` is given, it stores the serving tables and also receives status messages.

    To continue from an existing warehouse, pass ``raw`` to load the star schema from an external raw layer, and
    ``inherited`` to seed the dimension and fact tables with initial rows, keyed by table name.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: Database | None = None,
        raw: RawLayer | None = None,
        inherited: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self.landing = LandingZone(self.root / "landing/trips")
        self.raw = raw or ParquetBatches(self.root / "raw/trips")
        self.quarantine = ParquetBatches(self.root / "quarantine/trips")
        business_folder, inherited = self.root / "business", inherited or {}
        self.dimensions = {
            dimension: Table(
                business_folder,
                dimension.table,
                dimension.schema,
                inherited=inherited.get(dimension.table),
            )
            for dimension in DIMENSIONS
        }
        self.fact = Table(
            business_folder,
            FACT_TABLE,
            FACT_SCHEMA,
            partition_by_week("datetime"),
            inherited.get(FACT_TABLE),
        )
        self.star_tables = {
            table.name: table for table in (*self.dimensions.values(), self.fact)
        }
        self.counted_trips = Table(
            self.root / "control",
            "counted_trips",
            BATCHED_TRIP_SCHEMA,
            partition_by_day("datetime"),
        )
        self.corrections = AppendOnlyTable(
            self.root / "control/corrections", CORRECTION_SCHEMA
        )
        self.replaced_keys = Table(
            self.root / "control", "replaced_keys", REPLACED_KEY_SCHEMA
        )
        self.reports = self.root / "reports"
        self.serving: ServingLayer = database or ParquetServingLayer(
            self.root / "serving"
        )
        self.log = AppendOnlyTable(self.root / f"control/{STATUS_TABLE}", STATUS_SCHEMA)
        self.uploads = AppendOnlyTable(self.root / "control/uploads", UPLOAD_SCHEMA)
        self._database = database

    def star(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Read the current fact table and the region and data source dimensions."""
        return (
            self.fact.read(),
            self.dimensions[REGIONS].read(),
            self.dimensions[SOURCES].read(),
        )

    def ledger(self) -> BatchLedger:
        """Return the state of each batch as of the fact table's latest commit."""
        return BatchLedger(self.fact.notes())

    def fact_between(self, start_date: date, end_date: date) -> DataFrame:
        """Read the fact rows in an inclusive date range, scanning only the overlapping week partitions."""
        return self.fact.read(week_keys(start_date, end_date)).filter(
            day_of("datetime").between(start_date, end_date)
        )

    def publish(self, table: Table) -> None:
        """Overwrite a table's serving copy. Hold its write lock so that a stale copy can't replace a newer one."""
        self.serving.replace(table.name, table.read())

    def log_status(self, messages: Iterable[tuple[str, str]]) -> None:
        """Append ``(run_id, message)`` pairs to the status log with the current timestamp."""
        timestamp = utc_now()
        rows = [(run_id, timestamp, message) for run_id, message in messages]
        self.log.record(rows)
        if self._database:
            self._database.insert(STATUS_TABLE, rows)
