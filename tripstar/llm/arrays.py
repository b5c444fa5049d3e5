"""Helpers for the Arrow batches that tasks work on."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
# What a row weighs besides its text. It keeps a slice under 2**16 rows.
_ROW_OVERHEAD_BYTES = 64
# 2**64 divided by the golden ratio, the usual multiplier for hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def bounded_ranges(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges, each weighing at most ``limit`` plus the weight of its first item."""
    cuts = np.flatnonzero(np.diff(np.cumsum(weights, dtype=np.int64) // limit)) + 1
    return pairwise([0, *cuts.tolist(), len(weights)])


def text_ranges(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts that are small enough for working arrays with an element per byte."""
    return bounded_ranges(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        SLICE_BYTES,
    )


def text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """The texts in ``text_ranges``. A function that yields a result for each never holds that of a whole batch."""
    for texts in batches:
        yield from (texts[first:last] for first, last in text_ranges(texts))
        # A worker outlives its task, and Arrow would keep all that it has ever needed.
        pa.default_memory_pool().release_unused()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts back to back, and the offset of each text followed by the total. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position, the eight bytes from there as a little-endian number, with zeros beyond the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Fold one more 64-bit value into each hash."""
    hashes = (hashes ^ values) * HASH_MULTIPLIER
    return (hashes ^ (hashes >> 32)) * HASH_MULTIPLIER


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each non-empty range of bytes, from its length and its first and last eight bytes."""
    sizes = (ends - starts).astype(np.uint64)
    eights = sliding_uint64(data)
    beyond = 64 - 8 * np.minimum(sizes, 8)
    return combine_hashes(
        combine_hashes(sizes, eights[starts] << beyond),
        eights[np.maximum(ends - 8, starts)] << beyond,
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """True for each row that differs from the row before it."""
    first = np.ones(len(columns[0]), bool)
    first[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return first


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All indexes of the ranges with these starts and lengths, one range after the other."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by ``keys`` anew, so that no group spans two. The caller bounds a group's size."""
    rest = None
    for batch in filter(len, batches):
        batch = batch if rest is None else pa.concat_batches([rest, batch])
        last_group = int(group_starts(batch, keys)[-1])
        if last_group:
            yield batch[:last_group]
        rest = batch[last_group:]
    if rest is not None:
        yield rest


def group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    return np.flatnonzero(is_run_start(*(batch[key].to_numpy() for key in keys)))
