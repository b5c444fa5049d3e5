"""Adds batches to the fact table and retracts them, each at most once.

The fact table's notes hold the ledger of batch states. They are committed atomically with the counts, so the two stay
consistent even if a job is interrupted. Call these functions within ``lake.fact.writing()``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.operators.duplicates import deduplicate_trips
from tripstar.operators.facts import (
    add_counts,
    aggregate_hourly_counts,
    subtract_counts,
)
from tripstar.operators.key_codes import KeyCodes
from tripstar.schemas import REGIONS, SOURCES
from tripstar.sources.lake import Lake
from tripstar.sources.ledger import BatchState


class BatchStateError(ValueError):
    """Raised when a batch's ledger state does not allow the requested operation."""


def get_pending_batches(lake: Lake, batch_ids: Sequence[str]) -> list[str]:
    """Return the given batch ids that are not yet in the ledger."""
    ledger = lake.ledger()
    return [batch_id for batch_id in batch_ids if batch_id not in ledger]


def get_batches_by_status(lake: Lake, *states: BatchState) -> list[str]:
    return sorted(
        batch_id for batch_id, state in lake.ledger().items() if state in states
    )


def get_counted_batches(lake: Lake) -> list[str]:
    """Return the ids of the batches counted in the fact table, with or without deduplication."""
    return get_batches_by_status(
        lake, BatchState.COUNTED, BatchState.COUNTED_WITHOUT_COPIES
    )


def require_uncounted(lake: Lake, batch_ids: Sequence[str]) -> None:
    """Raise if any of the batches is already counted, as changing its raw rows would make it impossible to retract."""
    if counted_ids := sorted(set(batch_ids) & set(get_counted_batches(lake))):
        raise BatchStateError(f"the fact already counts: {', '.join(counted_ids)}")


def index_counted_trips(lake: Lake) -> None:
    """Append each counted batch's distinct trips to ``lake.counted_trips``, skipping batches listed in its notes.

    Duplicate rows left by an interrupted job are harmless, as the table is only used for existence checks.
    """
    with lake.counted_trips.writing() as index:
        indexed = index.notes()
        if missing_ids := [
            batch_id
            for batch_id in get_counted_batches(lake)
            if batch_id not in indexed
        ]:
            index.append(
                lake.raw.open(missing_ids).trips.distinct(),
                indexed | dict.fromkeys(missing_ids, True),
            )


def filter_uncounted_trips(
    lake: Lake, trips: DataFrame, summary: DataFrame | None = None
) -> DataFrame:
    """Deduplicate ``trips`` and drop those already in a counted batch. Only partitions for the same days are read.

    Finding those days requires a scan of ``trips``, unless a ``summary`` covering the same days is provided.
    """
    index_counted_trips(lake)
    existing = lake.counted_trips.read(
        lake.counted_trips.partitions_of(trips if summary is None else summary)
    )
    return deduplicate_trips(
        trips,
        existing.filter(
            ~F.col("batch_id").isin(get_batches_by_status(lake, BatchState.RETRACTED))
        ),
    )


def add_batches(
    lake: Lake,
    batch_ids: Sequence[str],
    trips: DataFrame,
    counts: DataFrame,
    state: BatchState = BatchState.COUNTED,
) -> None:
    """Merge the trip counts of pending batches into the fact table, creating it if it doesn't exist."""

    def add_with_encoded_keys(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        codes = KeyCodes(
            lake.dimensions[REGIONS].read(), lake.dimensions[SOURCES].read()
        )
        return codes.decode(
            add_counts(codes.encode(existing), codes.encode(incoming), *codes.columns)
        )

    if batch_ids or not lake.fact.exists():
        merge_fn = (
            add_with_encoded_keys
            if all(table.exists() for table in lake.dimensions.values())
            else add_counts
        )
        lake.fact.merge(
            counts, merge_fn, lake.ledger().notes_with(batch_ids, state), trips
        )


def retract_batches(lake: Lake, batch_ids: Sequence[str]) -> list[str]:
    """Subtract the given batches that are counted and return their ids. Later loads skip retracted batches."""
    ledger = lake.ledger()
    if deduped_ids := [
        batch_id
        for batch_id in batch_ids
        if ledger.get(batch_id) == BatchState.COUNTED_WITHOUT_COPIES
    ]:
        raise BatchStateError(
            f"loaded without copies, so their share of the counts is unknown: {', '.join(deduped_ids)}"
        )
    counted_ids = [
        batch_id for batch_id in batch_ids if ledger.get(batch_id) == BatchState.COUNTED
    ]
    if counted_ids:
        batches = lake.raw.open(counted_ids)
        if missing_ids := sorted(set(counted_ids) - batches.columns.keys()):
            raise FileNotFoundError(f"not in the raw layer: {', '.join(missing_ids)}")
        notes = ledger.notes_with(counted_ids, BatchState.RETRACTED)
        lake.fact.merge(
            aggregate_hourly_counts(batches.trips),
            subtract_counts,
            notes,
            batches.trips,
        )
    return counted_ids
