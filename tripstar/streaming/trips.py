"""Streaming jobs that load, aggregate and deduplicate trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripstar.files import Folder
from tripstar.functions.labels import normalize_label
from tripstar.functions.messages import RAW_STAGE
from tripstar.functions.times import day_of, week_start
from tripstar.operators.duplicates import DEDUP_COLUMNS
from tripstar.plans.counts import get_pending_batches
from tripstar.plans.load import STAR_STAGES, StageRun, load_batches
from tripstar.schemas import COUNT, DATE, NUMBER, TEXT, TRIP_SCHEMA, make_schema
from tripstar.sources.batches import BatchGroup
from tripstar.sources.lake import Lake
from tripstar.sources.ledger import format_micro_batch_id
from tripstar.sources.tables import AppendOnlyTable, Table, partition_by_month
from tripstar.streaming.arrivals import start

_FEED_WEEK = ("region", "week_start_date", "datasource")
_FEED_WEEKS = make_schema(
    region=TEXT, week_start_date=DATE, datasource=TEXT, trips=COUNT, cells=COUNT
)
_WEEKLY_REPORT = make_schema(
    region=TEXT, week_start_date=DATE, trips=COUNT, cells=COUNT, weekly_avg_trips=NUMBER
)


def load_star(
    trips: DataFrame,
    lake: Lake,
    name: str = "stream",
    every: str | None = None,
    publish: bool = False,
) -> StreamingQuery:
    """Load each micro-batch into the lake as batch ``<name>-<epoch_id>``, using the standard load stages and logging.

    The query is stateless. A replayed micro-batch keeps its id, so the fact table's ledger prevents double counting.
    An incoming ``batch_id`` column is preserved in the raw layer as ``upload_id``.

    Publishing copies whole tables, so it is left to a separate job. Set ``publish`` to run it after every micro-batch.
    """

    def load_micro_batch(df: DataFrame, epoch_id: int) -> None:
        batch_id = format_micro_batch_id(name, epoch_id)
        run = StageRun(lake, RAW_STAGE, {batch_id: batch_id})
        with run.logged():
            run.begin("write the raw batch")
            batch_df = df.withColumnRenamed("batch_id", "upload_id").withColumn(
                "batch_id", F.lit(batch_id)
            )
            if get_pending_batches(lake, [batch_id]):
                lake.raw.write(BatchGroup([batch_id], batch_df))
        load_batches(lake, [batch_id], STAR_STAGES, publish=publish)

    return start(
        trips, (lake.root / f"control/streams/{name}").path, load_micro_batch, every
    )


class WeeklyAverage:
    """Maintains trip counts, cell counts and average trips per cell by lowercased region and week, in ``folder``.

    The state is one small row per region, data source and week: a trip count and a bitmap of the week's 168 hours.
    Updates are upserted into a table at that grain, and the affected months are then re-aggregated into the report.
    """

    def __init__(self, folder: Folder):
        self._checkpoint = (folder / "checkpoint").path
        self._feeds = Table(
            folder, "feed_weeks", _FEED_WEEKS, partition_by_month("week_start_date")
        )
        self._report = Table(
            folder, "report", _WEEKLY_REPORT, partition_by_month("week_start_date")
        )

    def start(self, trips: DataFrame, every: str | None = None) -> StreamingQuery:
        hour_of_week = F.coalesce(
            F.weekday(day_of("datetime")) * 24 + F.hour("datetime"), F.lit(0)
        )
        hour_bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.col("hour") % 64
        )
        masks = [
            F.bit_or(F.when(F.shiftright("hour", 6) == word_idx, hour_bit).otherwise(0))
            for word_idx in range(3)
        ]
        source_counts_df = (
            trips.withColumns(
                {
                    "region": normalize_label("region"),
                    "datasource": normalize_label("datasource"),
                    "hour": hour_of_week,
                }
            )
            .withColumn("week_start_date", week_start("datetime"))
            .groupBy(*_FEED_WEEK)
            .agg(
                F.count("*").alias("trips"),
                sum(F.bit_count(mask) for mask in masks).cast("long").alias("cells"),
            )
        )
        return start(source_counts_df, self._checkpoint, self._update, every)

    def read(self) -> DataFrame:
        return self._report.read()

    def _update(self, updates_df: DataFrame, _: int) -> None:
        with self._feeds.writing(), self._report.writing():
            affected_months = self._feeds.upsert(updates_df, _FEED_WEEK)
            report_df = (
                self._feeds.read(affected_months)
                .groupBy("region", "week_start_date")
                .agg(F.sum("trips").alias("trips"), F.sum("cells").alias("cells"))
                .withColumn("weekly_avg_trips", F.col("trips") / F.col("cells"))
            )
            self._report.overwrite_partitions(report_df)


class TripDeduplicator:
    """Deduplicates a trip stream, appending the first occurrence of each trip to a table in ``folder``.

    State is kept indefinitely because a duplicate can arrive at any time. An aggregation is used instead of
    ``dropDuplicates`` so that duplicates within a micro-batch are combined before the shuffle, not in a single task
    after it. A trip is new if its earliest and latest micro-batch timestamps are equal.
    """

    def __init__(self, folder: Folder):
        self._checkpoint = (folder / "checkpoint").path
        self._trips = AppendOnlyTable(folder / "trips", TRIP_SCHEMA)

    def start(self, trips: DataFrame, every: str | None = None) -> StreamingQuery:
        new_trips_df = (
            trips.withColumn("arrived", F.current_timestamp())
            .groupBy(*DEDUP_COLUMNS)
            .agg((F.min("arrived") == F.max("arrived")).alias("is_new"))
            .filter("is_new")
        )
        return start(new_trips_df, self._checkpoint, self._append, every)

    def read(self) -> DataFrame:
        return self._trips.read()

    def _append(self, trips: DataFrame, epoch_id: int) -> None:
        self._trips.append(trips, delivery=f"{epoch_id:010d}")
