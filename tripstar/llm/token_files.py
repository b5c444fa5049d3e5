"""Read and write token IDs as flat binary files that a training loop can memory-map.

A dataset directory contains parts, each covering a range of document IDs, and a Parquet ``manifest`` that lists them.
Each part consists of three files:

- ``.bin``: the concatenated token IDs of its documents, as little-endian uint16 or uint32;
- ``.idx``: each document's token offset in ``.bin``, followed by the total token count, as little-endian uint64;
- ``.keys``: the document IDs, as Parquet.

A part's ``token_base`` in the manifest is the cumulative token count of all preceding parts. Adding it to a local
offset gives the global offset in the corpus, so tasks can write their parts independently.
"""

from collections.abc import Iterator
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tripstar.files import Folder
from tripstar.llm import task_files
from tripstar.llm.arrays import (
    SLICE_BYTES,
    bounded_ranges,
    unflatten_bytes,
    flatten_bytes,
    text_ranges,
)
from tripstar.llm.jobs import ship_package, sanitize_utf8
from tripstar.llm.word_cache import WordCache
from tripstar.runtime import shuffle_partitions

_OFFSET_TYPE = np.dtype("<u8")
_WORDS_PER_CHUNK = 256


class _Encoder:
    """Picklable tokenizer wrapper that lazily loads its JSON definition once per worker."""

    def __init__(self, definition: str):
        self._definition = definition

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache | None:
        """A word cache if the tokenizer is plain byte-level BPE, which encodes words independently; otherwise None."""
        pre_tokenizer = self.tokenizer.pre_tokenizer
        model = self.tokenizer.model
        is_cacheable = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self.tokenizer.normalizer is None
            and isinstance(model, models.BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and None not in map(model.token_to_id, pre_tokenizer.alphabet())
            and all(
                token.special
                for token in self.tokenizer.get_added_tokens_decoder().values()
            )
        )
        return WordCache(self._encode_words) if is_cacheable else None

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Token lengths in bytes, indexed by token ID. Byte-level vocabularies use one character per byte."""
        vocabulary = self.tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._cache:
            return self._cache.encode(texts)
        encodings = self.tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in multi-word sequences for speed, then use token lengths to split the IDs by word."""
        strings = words.to_numpy(zero_copy_only=False).tolist()
        sequences = [
            strings[start : start + _WORDS_PER_CHUNK]
            for start in range(0, len(strings), _WORDS_PER_CHUNK)
        ]
        encode = partial(
            self.tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.fromiter(
            chain.from_iterable(encode([sequence])[0].ids for sequence in sequences),
            np.int32,
        )
        offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), flatten_bytes(words)[1], "right"
        )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)


def _write_part(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: Broadcast,
    id_type: str,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    batches = filter(len, batches)
    if (first_batch := next(batches, None)) is None:
        return
    name = task_files.attempt_file_name()
    first_doc_id = first_batch["doc_id"].take([0])
    n_documents = n_tokens = 0
    with (
        task_files.create(f"{folder}/{name}.bin") as token_file,
        task_files.create(f"{folder}/{name}.idx") as offset_file,
        task_files.create(f"{folder}/{name}.keys") as key_file,
        pq.ParquetWriter(key_file, first_batch.select(["doc_id"]).schema) as key_writer,
    ):
        offset_file.write(np.zeros(1, _OFFSET_TYPE))
        for batch in chain([first_batch], batches):
            key_writer.write_batch(batch.select(["doc_id"]))
            n_documents += len(batch)
            for start, end in text_ranges(batch["text"]):
                encoded = encoder.value.encode(batch["text"][start:end])
                token_counts = encoded.value_lengths().to_numpy()
                ids = np.insert(
                    encoded.flatten().to_numpy().astype(id_type),
                    np.cumsum(token_counts),
                    end_id,
                )
                token_file.write(ids)
                offset_file.write(
                    (n_tokens + np.cumsum(token_counts + 1, dtype=np.int64)).astype(
                        _OFFSET_TYPE
                    )
                )
                n_tokens += len(ids)
    yield pa.record_batch(
        {
            "name": [name],
            "first_doc_id": first_doc_id,
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
        }
    )


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str | Path,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize documents with a ``tokenizers`` file and write them to a new directory, sorted by ascending ID.

    Texts are not truncated. ``end_id`` is appended to each document, so a null or empty text produces only that token.
    No other special tokens are added, and special token strings in the input are encoded as ordinary text. Invalid
    UTF-8 is replaced with U+FFFD. Null IDs sort first. Rows with duplicate IDs are all written, ordered by text hash.
    Other columns are ignored.

    One part is written per shuffle partition, and empty input produces an empty manifest. The output is complete once
    the manifest exists.
    """
    spark = documents.sparkSession
    if not 0 <= end_id < 1 << 31:
        raise ValueError(f"end_id {end_id} is not a token id")
    folder = task_files.require_empty_output(spark, path)
    ship_package(spark)
    encoder = _Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    id_type = (
        "<u2"
        if max(end_id, *encoder.tokenizer.get_vocab().values()) < 1 << 16
        else "<u4"
    )
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    sort_keys = (F.col("doc_id"), F.xxhash64("text"))
    input_df = documents.select(
        F.col(id_col).alias("doc_id"), sanitize_utf8(text_col).alias("text")
    )
    parts = (
        input_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(
                _write_part,
                folder=folder.uri,
                encoder=broadcast_encoder,
                id_type=id_type,
                end_id=end_id,
            ),
            f"name string, first_doc_id {dict(input_df.dtypes)['doc_id']}, n_documents long, n_tokens long",
        )
    )
    # This unpartitioned window is cheap because it processes only one row per input partition.
    preceding_window = Window.orderBy("name").rowsBetween(Window.unboundedPreceding, -1)
    base_offsets = {
        "document_base": F.coalesce(
            F.sum("n_documents").over(preceding_window), F.lit(0)
        ),
        "token_base": F.coalesce(F.sum("n_tokens").over(preceding_window), F.lit(0)),
    }
    parts.withColumns(base_offsets | {"id_type": F.lit(id_type)}).write.parquet(
        (folder / task_files.MANIFEST).path
    )


def _read_array_slice(
    file: pa.NativeFile, dtype: np.dtype, start: int, end: int
) -> np.ndarray:
    """Read elements ``[start, end)`` from a flat binary file. The read is zero-copy if the file is memory-mapped."""
    file.seek(start * dtype.itemsize)
    return np.frombuffer(
        file.read_buffer((end - start) * dtype.itemsize), dtype, end - start
    )


def _read_part(folder: str, part: dict, packed: bool) -> Iterator[pa.RecordBatch]:
    stem = f"{folder}/{part['name']}"
    id_type = np.dtype(part["id_type"])
    docs_read = 0
    with (
        task_files.open_random_access(f"{stem}.bin") as token_file,
        task_files.open_random_access(f"{stem}.idx") as offset_file,
        task_files.open_random_access(f"{stem}.keys") as key_file,
    ):
        expected_sizes = (
            part["n_tokens"] * id_type.itemsize,
            (part["n_documents"] + 1) * _OFFSET_TYPE.itemsize,
        )
        if (token_file.size(), offset_file.size()) != expected_sizes:
            raise ValueError(
                f"the files of {stem} don't have the sizes that the manifest gives"
            )
        for keys in pq.ParquetFile(key_file).iter_batches(use_threads=False):
            offsets = _read_array_slice(
                offset_file, _OFFSET_TYPE, docs_read, docs_read + len(keys) + 1
            ).astype(np.int64)
            token_counts = np.diff(offsets)
            docs_read += len(keys)
            for start, end in bounded_ranges(token_counts, SLICE_BYTES // 4):
                ids = _read_array_slice(
                    token_file, id_type, offsets[start], offsets[end]
                ).astype("<i4")
                slice_offsets = offsets[start : end + 1] - offsets[start]
                yield pa.record_batch(
                    {
                        "doc_id": keys["doc_id"][start:end],
                        "start": part["token_base"] + offsets[start:end],
                        "n_tokens": token_counts[start:end],
                        "token_ids": (
                            unflatten_bytes(ids, 4 * slice_offsets).cast(pa.binary())
                            if packed
                            else pa.ListArray.from_arrays(
                                pa.array(slice_offsets, pa.int32()), ids
                            )
                        ),
                    }
                )


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read token files into a DataFrame with one row per document.

    The columns are ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids``. The end-of-document
    token is included. ``token_ids`` is an array, or a binary column of little-endian int32 values if ``packed`` is set.
    """
    ship_package(spark)
    folder = Folder(spark, path)
    manifest = spark.read.parquet((folder / task_files.MANIFEST).path)
    uri = folder.uri

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                yield from _read_part(uri, part, packed)

    doc_id_type = dict(manifest.dtypes)["first_doc_id"]
    token_ids_type = "binary" if packed else "array<int>"
    return manifest.repartition(shuffle_partitions(spark)).mapInArrow(
        read_parts,
        f"doc_id {doc_id_type}, start long, n_tokens long, token_ids {token_ids_type}",
    )
