"""Byte-level BPE tokenisation using a SentencePiece model serialised directly from a rank file.

SentencePiece merges characters rather than bytes, highest score first. Each byte is therefore mapped to a printable
character, and each token to the corresponding piece, with its negated rank as the score. No training is involved.
"""

import base64
import struct
from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from tripstar.llm.arrays import (
    SLICE_BYTES,
    bounded_ranges,
    unflatten_bytes,
    flatten_bytes,
    text_slices,
)
from tripstar.llm.jobs import ship_package, unique_column_name, sanitize_utf8
from tripstar.llm.word_cache import SPLIT_PATTERN, WordCache

# Printable ASCII maps to itself; every other byte maps to a letter at U+0100 or above.
_CHARACTER_OF_BYTE = {
    byte: byte if 0x21 <= byte <= 0x7E else 0x100 + byte for byte in range(256)
}
_BYTE_OF_CHARACTER = {character: byte for byte, character in _CHARACTER_OF_BYTE.items()}
# SentencePiece requires a piece for unknown input. No byte sequence maps to it.
_UNKNOWN_PIECE = "\N{REPLACEMENT CHARACTER}"
# Scores are 32-bit floats, which represent integers exactly up to this value.
_MAX_RANK = 1 << 24

# Field numbers and enum values from SentencePiece's protobuf schema.
_MODEL_PIECES = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_TRAINER_MODEL_TYPE = 3
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5
_TYPE_UNKNOWN, _TYPE_BPE = 2, 2

# Regex engines differ on which recently added Unicode characters are letters and digits. This one matches tiktoken.
_SPLITTER = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _pre_tokenize(text: str) -> list[bytes]:
    return [match.encode() for match, _ in _SPLITTER.pre_tokenize_str(text)]


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_CHARACTER_OF_BYTE)


def _piece_to_token(piece: str) -> bytes:
    return piece.translate(_BYTE_OF_CHARACTER).encode("latin-1")


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise ``ranks`` as a SentencePiece BPE model with normalisation disabled.

    The pieces are the tokens in input order, followed by the unknown piece.
    """
    pieces = [
        _encode_field(_PIECE_TEXT, _token_to_piece(token).encode())
        + _encode_field(_PIECE_SCORE, -float(rank))
        for token, rank in ranks.items()
    ]
    pieces.append(
        _encode_field(_PIECE_TEXT, _UNKNOWN_PIECE.encode())
        + _encode_field(_PIECE_TYPE, _TYPE_UNKNOWN)
    )
    flags = (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES)
    normalizer_spec = _encode_field(_NORMALIZER_NAME, b"identity") + b"".join(
        _encode_field(flag, 0) for flag in flags
    )
    return (
        b"".join(_encode_field(_MODEL_PIECES, piece) for piece in pieces)
        + _encode_field(_MODEL_TRAINER, _encode_field(_TRAINER_MODEL_TYPE, _TYPE_BPE))
        + _encode_field(_MODEL_NORMALIZER, normalizer_spec)
    )


class ByteBpe:
    """A byte-level BPE vocabulary whose token ids are merge ranks. Special token strings are encoded as plain text."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if len({rank for rank in ranks.values() if 0 <= rank <= _MAX_RANK}) < len(
            ranks
        ):
            raise ValueError(f"ranks must be distinct numbers from 0 to {_MAX_RANK}")
        self._model = serialise_model(ranks)
        self._ranks = np.fromiter(ranks.values(), np.int32)

    @classmethod
    def from_file(cls, path: str | Path) -> "ByteBpe":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def __getstate__(self) -> dict:
        return {"_model": self._model, "_ranks": self._ranks}

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._cache.encode(texts)

    def encode_verified(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        if not self.decode(ids).equals(texts.cast(pa.binary()).fill_null(b"")):
            raise ValueError("the ids of a text don't decode to that text")
        return ids

    def decode(self, ids: pa.Array) -> pa.Array:
        token_counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        decoded = []
        for start, end in bounded_ranges(token_counts, SLICE_BYTES // 4):
            data, offsets = flatten_bytes(self._tokens_of(ids[start:end].flatten()))
            decoded.append(
                unflatten_bytes(
                    data, offsets[np.append(0, np.cumsum(token_counts[start:end]))]
                )
            )
        return pa.concat_arrays(decoded).cast(pa.binary())

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    @cached_property
    def _whole_pieces(self) -> dict[bytes, tuple[int]]:
        """Mapping from each piece's original token bytes to a 1-tuple of its index in the model."""
        return {
            _piece_to_token(self._processor.id_to_piece(index)): (index,)
            for index in range(len(self._ranks))
        }

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by rank, with null for unused ranks."""
        tokens_by_rank = dict(zip(self._ranks.tolist(), self._whole_pieces))
        return pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.large_binary(),
        )

    def _tokens_of(self, ids: pa.Array) -> pa.Array:
        try:
            tokens = self._tokens.take(ids)
        except IndexError as error:
            raise ValueError("an id is not in the vocabulary") from error
        if tokens.null_count > ids.null_count:
            raise ValueError("an id is not in the vocabulary")
        return tokens

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        pre_tokens_by_word = list(
            map(_pre_tokenize, words.to_numpy(zero_copy_only=False))
        )
        pre_tokens = list(chain.from_iterable(pre_tokens_by_word))
        merged = self._processor.encode(
            list(map(_token_to_piece, pre_tokens)), num_threads=1
        )
        # A pre-token found in the vocabulary is encoded as a single token, even if no merge sequence produces it.
        piece_ids = pa.array(
            list(map(self._whole_pieces.get, pre_tokens, merged)), pa.list_(pa.int32())
        )
        word_offsets = piece_ids.offsets.take(
            np.cumsum([0, *map(len, pre_tokens_by_word)])
        )
        return pa.ListArray.from_arrays(
            word_offsets, self._ranks[piece_ids.values.to_numpy()]
        )


def _broadcast_vocabulary(spark: SparkSession, vocabulary: ByteBpe) -> Broadcast:
    """Broadcast the vocabulary. Each worker loads it once and reuses its word cache across tasks."""
    ship_package(spark)
    return spark.sparkContext.broadcast(vocabulary)


def encode(
    documents: DataFrame,
    vocabulary: ByteBpe,
    text_col: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column by tokenising each text without truncation. Null or empty text gives an empty array.

    Rows are encoded independently without a shuffle, so duplicates are preserved and empty input gives empty output.
    Invalid UTF-8 bytes are replaced with U+FFFD. With ``verify``, the ids are decoded again and an error is raised if
    the result differs from the text.
    """
    vocab_bc = _broadcast_vocabulary(documents.sparkSession, vocabulary)

    @F.arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            vocab_bc.value.encode_verified if verify else vocab_bc.value.encode,
            text_slices(batches),
        )

    return documents.withColumn("token_ids", encode_texts(sanitize_utf8(text_col)))


def decode(
    encoded_df: DataFrame, vocabulary: ByteBpe, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` column, which is binary because a token sequence can end mid-character.

    Null arrays and null ids decode to empty bytes. An out-of-vocabulary id raises an error.
    """
    vocab_bc = _broadcast_vocabulary(encoded_df.sparkSession, vocabulary)

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return vocab_bc.value.decode(ids)

    return encoded_df.withColumn("decoded", decode_ids(ids_col))


def round_trip(
    documents: DataFrame, vocabulary: ByteBpe, text_col: str = "text"
) -> DataFrame:
    """Combine ``encode`` and ``decode`` in a single UDF to avoid sending the ids to a second worker."""
    vocab_bc = _broadcast_vocabulary(documents.sparkSession, vocabulary)

    @F.arrow_udf("token_ids array<int>, decoded binary")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in map(vocab_bc.value.encode, text_slices(batches)):
            yield pa.StructArray.from_arrays(
                [ids, vocab_bc.value.decode(ids)], ["token_ids", "decoded"]
            )

    struct_col = unique_column_name(documents, "both")
    result_df = documents.withColumn(
        struct_col, encode_and_decode(sanitize_utf8(text_col))
    )
    return result_df.withColumns(
        {name: F.col(struct_col)[name] for name in ("token_ids", "decoded")}
    ).drop(struct_col)
