"""Cache token IDs per distinct word, for tokenizers that pre-tokenize with ``SPLIT_PATTERN``."""

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripstar.llm.arrays import unflatten_bytes, flatten_bytes, word_hashes

# Pre-tokenization regex used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPACE, _NEWLINE = b" \n"
# False for ASCII bytes up to and including space, and for the UTF-8 lead bytes of all other whitespace.
_IS_WORD_START = np.array(
    [byte > _SPACE and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_IS_PUNCTUATION = np.array([chr(byte) in string.punctuation for byte in range(256)])
_SLOT_BITS = 22


def get_tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


def _find_word_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets at which the texts can be split without changing any ``SPLIT_PATTERN`` match.

    The last whitespace character before a word always starts a match: a space becomes the word's prefix, and a newline
    is matched on its own. Punctuation after a letter or digit also starts a match.
    """
    whitespace_idx = np.flatnonzero((data[:-1] == _SPACE) | (data[:-1] == _NEWLINE))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    whitespace_idx = whitespace_idx[
        _IS_WORD_START[data[whitespace_idx + 1]] & ~is_boundary[whitespace_idx + 1]
    ]
    is_boundary[whitespace_idx] = True
    is_boundary[whitespace_idx[data[whitespace_idx] == _NEWLINE] + 1] = True
    before_punct_idx = np.flatnonzero(_IS_PUNCTUATION.take(data[1:]))
    is_boundary[before_punct_idx[_IS_ALPHANUMERIC[data[before_punct_idx]]] + 1] = True
    return np.flatnonzero(is_boundary)


class _ByteStringBuffer:
    """Contiguous storage for byte strings that uses far less memory than Python objects. Entry 0 is empty."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._offsets = bytearray(16)

    def __len__(self) -> int:
        return len(self._offsets) // 8 - 1

    @property
    def n_bytes(self) -> int:
        return len(self._data) + len(self._offsets)

    def extend(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self._offsets += (offsets[1:].astype(np.int64) + len(self._data)).tobytes()
        self._data += data.tobytes()

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).take(
            indices
        )


class WordCache:
    """Cache of the token IDs returned by ``encode_words``, cleared once it exceeds ``capacity`` bytes.

    The cache is direct-mapped: a word's hash selects a slot, which points to the entry most recently stored there.
    A hit requires the entry's bytes to equal the word, so hash collisions cause cache misses but never wrong IDs.
    """

    def __init__(
        self, encode_words: Callable[[pa.Array], pa.ListArray], capacity: int = 64 << 20
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._clear()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text, or an empty list for a null text."""
        if self._words.n_bytes + self._ids.n_bytes > self._capacity:
            self._clear()
        data, offsets = flatten_bytes(texts)
        word_offsets = _find_word_offsets(data, offsets)
        ids, id_offsets = flatten_bytes(
            self._ids.take(self._entries(data, word_offsets))
        )
        token_offsets = id_offsets[np.searchsorted(word_offsets, offsets)] // 4
        return pa.ListArray.from_arrays(
            pa.array(token_offsets, pa.int32()), ids.view(np.int32)
        )

    def _clear(self) -> None:
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._words, self._ids = _ByteStringBuffer(), _ByteStringBuffer()

    def _entries(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the cache entry index of each word, encoding and inserting any cache misses."""
        words = unflatten_bytes(data, offsets)
        slots = (word_hashes(data, offsets[:-1], offsets[1:]) >> 64 - _SLOT_BITS).view(
            np.int64
        )
        entries = self._slots[slots]
        miss_idx = np.flatnonzero(
            pc.not_equal(self._words.take(entries), words).to_numpy(
                zero_copy_only=False
            )
        )
        if len(miss_idx):
            new_words = words.take(miss_idx).dictionary_encode()
            ids = self._encode_words(new_words.dictionary.cast(pa.large_string()))
            entries[miss_idx] = len(self._words) + new_words.indices.to_numpy()
            self._words.extend(*flatten_bytes(new_words.dictionary))
            self._ids.extend(
                ids.values.to_numpy(), 4 * ids.offsets.to_numpy().astype(np.int64)
            )
            self._slots[slots[miss_idx]] = entries[miss_idx]
        return entries
