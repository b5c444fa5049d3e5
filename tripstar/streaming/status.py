"""Monitoring tables for load runs, updated from the status log stream.

The state holds only a few min/max aggregates per run, so out-of-order and duplicate messages do not affect the result.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructField, StructType

from tripstar.files import Folder
from tripstar.operators.monitoring import (
    JOB_TIMEOUT_MINUTES,
    get_run_progress,
    find_stalled_runs,
)
from tripstar.operators.timing import STAGE_RUN_KEY, compute_stage_spans
from tripstar.schemas import COUNT, NUMBER, TEXT, TIME, make_schema
from tripstar.sources.tables import AppendOnlyTable, Table
from tripstar.streaming.arrivals import start


class RunAggregateTable(ABC):
    """Base class for a table in ``folder`` that materializes a streaming aggregate of the status log.

    Each micro-batch writes only the runs it updated, and reads return the latest row per key. Every ``compact_every``
    micro-batches, the updates are compacted into a base table and their directories are reused. ``compact_every`` must
    never change for an existing ``folder``.
    """

    schema: StructType
    keys: tuple[str, ...] = ("hashid",)

    def __init__(self, folder: Folder, compact_every: int = 100):
        row_schema = StructType([*self.schema, StructField("micro_batch", COUNT)])
        self._checkpoint = (folder / "checkpoint").path
        self._base = Table(folder, "runs", row_schema)
        self._changes = AppendOnlyTable(folder / "changes", row_schema)
        self._compact_every = compact_every

    def start(self, log: DataFrame, every: str | None = None) -> StreamingQuery:
        return start(
            self._aggregate(log).select(*self.schema.names),
            self._checkpoint,
            self._on_batch,
            every,
        )

    def read(self) -> DataFrame:
        return self._newest().select(*self.schema.names)

    @abstractmethod
    def _aggregate(self, log: DataFrame) -> DataFrame:
        """Aggregate the log to one row per key."""

    def _newest(self) -> DataFrame:
        df = self._base.read().unionByName(self._changes.read())
        agg_exprs = (
            F.max_by(name, "micro_batch").alias(name)
            for name in df.columns
            if name not in self.keys
        )
        return df.groupBy(*self.keys).agg(*agg_exprs)

    def _on_batch(self, updates_df: DataFrame, epoch_id: int) -> None:
        slot = epoch_id % self._compact_every
        with self._base.writing():
            self._changes.append(
                updates_df.withColumn("micro_batch", F.lit(epoch_id).cast(COUNT)),
                delivery=str(slot),
            )
            if slot == self._compact_every - 1:
                self._base.replace(self._newest())


class LoadStatus(RunAggregateTable):
    """Tracks the latest message and first-seen timestamp of each run."""

    schema = make_schema(hashid=TEXT, datetime=TIME, comments=TEXT, first_seen=TIME)

    def _aggregate(self, log: DataFrame) -> DataFrame:
        return get_run_progress(log)


class StageDurations(RunAggregateTable):
    """Tracks the duration of each stage that has logged both a start and a success message."""

    schema = make_schema(
        hashid=TEXT, stage=TEXT, started=TIME, finished=TIME, seconds=NUMBER
    )
    keys = STAGE_RUN_KEY

    def _aggregate(self, log: DataFrame) -> DataFrame:
        return compute_stage_spans(log).filter(F.col("seconds").isNotNull())


class StalledRuns(RunAggregateTable):
    """Tracks unfinished runs that have logged no message within a timeout.

    Runs are filtered at read time against the latest event time across all stored runs. A run therefore appears once
    its timeout elapses, without being rewritten, and drops out when a new message shows it has finished or resumed.
    """

    schema = make_schema(
        hashid=TEXT, datetime=TIME, comments=TEXT, finished=BooleanType()
    )

    def read(self, timeout_minutes: int = JOB_TIMEOUT_MINUTES) -> DataFrame:
        runs_df = super().read()
        return find_stalled_runs(
            runs_df, runs_df.agg(F.max("datetime")).scalar(), timeout_minutes
        )

    def _aggregate(self, log: DataFrame) -> DataFrame:
        return get_run_progress(log)
