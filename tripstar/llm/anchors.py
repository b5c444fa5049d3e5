"""Select the anchor positions that a sparse suffix array must index to find every duplicate window."""

from dataclasses import dataclass
from math import isqrt

import numpy as np

from tripstar.llm.arrays import (
    HASH_MULTIPLIER,
    sliding_uint64,
    combine_hashes,
    is_run_start,
)

MIN_LENGTH, MAX_LENGTH = 8, 1 << 14

_WINDOWS_PER_CHUNK = 1 << 15
_POSITION_BITS = 16


@dataclass(frozen=True)
class Windows:
    """Parameters for sliding windows of ``length`` bytes, each anchored at one of its first ``choices`` positions.

    All windows that share an anchor contain its *core*: the bytes from the anchor to the end of the earliest window.
    The anchor's *context* is their union: up to ``choices - 1`` bytes before it and up to ``length`` starting at it.
    """

    length: int
    choices: int

    @classmethod
    def of(cls, length: int) -> "Windows":
        """Return the default parameters for windows of ``length`` bytes.

        A larger ``choices`` gives fewer anchors but shorter cores, and so more false-positive core matches.
        """
        if not MIN_LENGTH <= length <= MAX_LENGTH:
            raise ValueError(
                f"the length must be from {MIN_LENGTH} to {MAX_LENGTH} bytes"
            )
        return cls(length, min(length - 7, 5 * length // 8))

    @property
    def core(self) -> int:
        return self.length - self.choices + 1

    def narrowed(self) -> "Windows":
        """Return parameters with the same length but fewer windows per anchor, and therefore a longer core."""
        return Windows(self.length, isqrt(self.choices) if self.choices > 16 else 1)


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, windows: Windows
) -> dict[str, np.ndarray]:
    """Return each anchor's text index (``row``), byte offset in that text (``position``) and core hash (``bucket``).

    In periodic text, consecutive anchors have identical contexts. Only the first of each such run is returned, and its
    ``stretch`` is the distance to the last.
    """
    words = sliding_uint64(data)
    positions = _select_anchor_positions(words, offsets, windows)
    rows = np.searchsorted(offsets, positions, "right") - 1
    buckets = np.zeros(len(positions), np.uint64)
    for shift in _word_offsets(0, windows.core):
        buckets = combine_hashes(buckets, words[positions + shift])

    has_full_context = (positions - offsets[rows] >= windows.choices - 1) & (
        offsets[rows + 1] - positions >= windows.length
    )
    duplicates = np.flatnonzero(
        ~is_run_start(rows, buckets, has_full_context) & has_full_context
    )
    for shift in _word_offsets(1 - windows.choices, windows.length):
        duplicates = duplicates[
            words[positions[duplicates] + shift]
            == words[positions[duplicates - 1] + shift]
        ]
    run_starts = np.delete(np.arange(len(positions)), duplicates)
    run_ends = np.delete(np.arange(len(positions)), duplicates - 1)
    return {
        "row": rows[run_starts],
        "position": (positions - offsets[rows])[run_starts].astype(np.int32),
        "stretch": (positions[run_ends] - positions[run_starts]).astype(np.int32),
        "bucket": buckets[run_starts].view(np.int64),
    }


def _word_offsets(start: int, end: int) -> list[int]:
    """Return the offsets of the 8-byte reads that exactly cover the byte range ``[start, end)``."""
    return [*range(start, end - 8, 8), end - 8]


def _select_anchor_positions(
    words: np.ndarray, offsets: np.ndarray, windows: Windows
) -> np.ndarray:
    """Select anchors by winnowing: in each window, pick the candidate whose 8-byte n-gram has the highest hash.

    Identical windows select the same relative position.
    """
    sizes = np.diff(offsets)
    window_counts = np.maximum(sizes - windows.length + 1, 0)
    in_bounds = np.repeat(
        np.tile([True, False], len(sizes)),
        np.column_stack([window_counts, sizes - window_counts]).ravel(),
    )
    n_windows = len(words) - windows.length + 1
    positions = [np.empty(0, np.int64)]
    for start in range(0, n_windows, _WINDOWS_PER_CHUNK):
        end = min(start + _WINDOWS_PER_CHUNK, n_windows)
        ngrams = words[start : end + windows.choices - 1].copy()
        # A run of one byte or two alternating bytes hashes to zero, which avoids an anchor at each of its positions.
        maxima = (
            (ngrams ^ (ngrams >> 16)) << _POSITION_BITS
        ) * HASH_MULTIPLIER | np.arange(len(ngrams), dtype=np.uint64)
        span = 1
        while span < windows.choices:
            step = min(span, windows.choices - span)
            maxima = np.maximum(maxima[:-step], maxima[step:])
            span = span + step
        maxima = maxima[in_bounds[start:end]]
        positions.append(
            start
            + (maxima[is_run_start(maxima)] % (1 << _POSITION_BITS)).astype(np.int64)
        )
    positions = np.concatenate(positions)
    return positions[is_run_start(positions)]
