"""A ledger of the batches counted in the fact table, compact enough to rewrite on every commit."""

import re
from collections.abc import Iterable, Iterator, Mapping
from enum import StrEnum
from typing import NamedTuple

_MICRO_BATCH_ID_PATTERN = re.compile(r"(.*)-([0-9]{10})", re.DOTALL)


class BatchState(StrEnum):
    """The state of a batch in the ledger. Batches without an entry are pending."""

    COUNTED = "counted"
    COUNTED_WITHOUT_COPIES = "counted without copies"
    RETRACTED = "retracted"


def format_micro_batch_id(stream: str, batch_number: int) -> str:
    return f"{stream}-{batch_number:010d}"


class _MicroBatchRange(NamedTuple):
    """An inclusive range of a stream's micro-batches that share the same state."""

    first: int
    last: int
    standing: BatchState


class BatchLedger(Mapping[str, BatchState]):
    """A mapping from batch id to state.

    A stream adds a batch on every trigger, so consecutive micro-batches with the same state are run-length encoded.
    The ledger therefore grows with the number of uploads and retractions, not with the age of a stream.

    ``metadata`` maps each upload id to its state, and the first id of each range to its state and length.
    """

    def __init__(self, metadata: Mapping[str, str | list] | None = None):
        self._uploads: dict[str, BatchState] = {}
        self._streams: dict[str, list[_MicroBatchRange]] = {}
        for batch_id, entry in (metadata or {}).items():
            state, length = (entry, 1) if isinstance(entry, str) else entry
            self._enter(batch_id, BatchState(state), length)

    def __getitem__(self, batch_id: str) -> BatchState:
        if match := _MICRO_BATCH_ID_PATTERN.fullmatch(batch_id):
            for batch_range in self._streams.get(match[1], []):
                if batch_range.first <= int(match[2]) <= batch_range.last:
                    return batch_range.standing
        return self._uploads[batch_id]

    def __iter__(self) -> Iterator[str]:
        yield from self._uploads
        for stream, batch_range in self._runs():
            yield from (
                format_micro_batch_id(stream, batch_number)
                for batch_number in range(batch_range.first, batch_range.last + 1)
            )

    def __len__(self) -> int:
        return len(self._uploads) + sum(
            batch_range.last - batch_range.first + 1 for _, batch_range in self._runs()
        )

    def notes_with(
        self, batch_ids: Iterable[str], state: BatchState
    ) -> dict[str, str | list]:
        """Return the metadata to store with a commit that sets the given batches to ``state``."""
        updated = BatchLedger(self._notes())
        for batch_id in sorted(batch_ids):
            updated._enter(batch_id, state)
        return updated._notes()

    def _runs(self) -> Iterator[tuple[str, _MicroBatchRange]]:
        return (
            (stream, batch_range)
            for stream, ranges in self._streams.items()
            for batch_range in ranges
        )

    def _notes(self) -> dict[str, str | list]:
        return self._uploads | {
            format_micro_batch_id(stream, batch_range.first): [
                batch_range.standing,
                batch_range.last - batch_range.first + 1,
            ]
            for stream, batch_range in self._runs()
        }

    def _enter(self, batch_id: str, state: BatchState, length: int = 1) -> None:
        if match := _MICRO_BATCH_ID_PATTERN.fullmatch(batch_id):
            stream, first = match[1], int(match[2])
            self._streams[stream] = _upsert_range(
                self._streams.get(stream, []),
                _MicroBatchRange(first, first + length - 1, state),
            )
        else:
            self._uploads[batch_id] = state


def _upsert_range(
    ranges: list[_MicroBatchRange], new_range: _MicroBatchRange
) -> list[_MicroBatchRange]:
    """Return the ranges with ``new_range`` replacing any overlap, merging adjacent ranges with the same state."""
    before = (
        r._replace(last=min(r.last, new_range.first - 1))
        for r in ranges
        if r.first < new_range.first
    )
    after = (
        r._replace(first=max(r.first, new_range.last + 1))
        for r in ranges
        if r.last > new_range.last
    )
    merged: list[_MicroBatchRange] = []
    for batch_range in (*before, new_range, *after):
        if merged and (merged[-1].last + 1, merged[-1].standing) == (
            batch_range.first,
            batch_range.standing,
        ):
            batch_range = batch_range._replace(first=merged.pop().first)
        merged.append(batch_range)
    return merged
