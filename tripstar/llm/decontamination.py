"""Detect benchmark items in documents using size-partitioned MinHash containment search.

An item is contained in a document if the document has most of the item's word shingles. Their Jaccard similarity can
still be tiny, so no single signature length suits all documents. As in LSH Ensemble (Zhu et al., 2016), documents and
items are therefore partitioned by shingle count, and the signature length for each pair of partitions is derived from
their size bounds. Signatures use one-permutation hashing, which keeps the minimum hash in each bin, so a long signature
costs no more than a short one. A document and an item that collide in a bin form a candidate pair, which is then
verified against the exact shingles.

Items often share a boilerplate phrase, which would make each of them a candidate for every document containing it.
Frequent shingles are therefore not indexed, and a longer signature compensates for the lower collision probability.

An item with fewer words than a shingle becomes one shorter shingle, so documents are also shingled at that length.
"""

import math
import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tripstar.llm.arrays import (
    flatten_bytes,
    combine_hashes,
    expand_ranges,
    is_run_start,
    text_ranges,
    text_slices,
    word_hashes,
)
from tripstar.llm.jobs import (
    Steps,
    ship_package,
    unique_column_name,
    stored,
    sanitize_utf8,
)
from tripstar.operators.relational import union_all, with_running_total

BLOCK_BYTES = 16 << 20

# Keys pack the shingle hash into the low bits and the text's row index within its slice into the high bits.
_HASH_BITS = 48
_ITEM_OVERHEAD_BYTES = 32
_ITEM_BUCKETS = 256
# Indexes are stored in parts because Parquet writers and readers buffer many rows at once.
_PART_BYTES = 64 << 10
# A shingle is frequent if it occurs in more than this many items of a block. Affects performance, not the miss rate.
_MAX_SHARERS = 16
# Non-ASCII whitespace and punctuation: general blocks, full-width forms, and marks from scripts written without spaces.
_WIDE_PUNCTUATION = (
    r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}"
    r"\x{FE10}-\x{FE1F}\x{FE30}-\x{FE6F}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}"
    r"\x{E5A}\x{E5B}\x{F04}-\x{F14}\x{104A}\x{104B}\x{17D4}-\x{17D6}\x{30FB}]"
)
# A character from a script written without spaces. Kana length and voicing marks have no specific Unicode script.
_UNSPACED = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}"
    r"\p{Tai_Le}\p{New_Tai_Lue}\p{Tai_Tham}\p{Tai_Viet}\p{Javanese}\p{Balinese}"
    r"\x{3099}-\x{309C}\x{30FC}\x{FF70}\x{FF9E}\x{FF9F}]"
)
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_IN_WORD = np.array([bool(_WORD.match(bytes([byte]))) for byte in range(256)])


@dataclass(frozen=True)
class Containment:
    """Matching rule: a document contains an item if it has at least ``threshold`` of the item's distinct shingles.

    ``miss_rate`` bounds the false negative probability per pair. The search reports no false positives.

    An item shorter than a shingle matches a document that has all its words consecutively. If it also has fewer than
    ``min_item_words`` words, it must match the whole document: by default, one word in a longer text is not leakage.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    min_item_words: int = 2

    def __post_init__(self) -> None:
        min_words = min(self.shingle_words, self.min_item_words)
        if min_words < 1 or not 0 < self.threshold <= 1 or not 0 < self.miss_rate < 1:
            raise ValueError(f"{self} is out of range")


@cache
def _bin_width(
    rule: Containment, document_partition: int, item_partition: int, shared: int
) -> int:
    """Return the widest bin that meets the miss rate for the partitions' largest texts, given ``shared`` shingles.

    A shared shingle is the minimum of its bin with probability at least 1 / (1 + load), where the load is the number
    of shingles from both texts per bin.
    """
    miss_prob = rule.miss_rate ** (1 / shared)
    n_bins = (2**document_partition + 2**item_partition) * (1 - miss_prob) / miss_prob
    return 1 << _HASH_BITS - min(_HASH_BITS, max(0, math.ceil(math.log2(n_bins))))


def _normalised(texts: pa.Array) -> pa.Array:
    """Normalise texts to case-folded UTF-8 that can be tokenised with ``_WORD``."""
    casefolded = pa.array(
        [text.casefold() for text in texts.to_numpy(zero_copy_only=False)],
        pa.large_string(),
    )
    cleaned = pc.replace_substring_regex(casefolded, _WIDE_PUNCTUATION, " ")
    return pc.replace_substring_regex(cleaned, _UNSPACED, r" \0 ").cast(
        pa.large_binary()
    )


def _shingles(text: bytes, shingle_words: int) -> Iterator[tuple[bytes, ...]]:
    words = _WORD.findall(text)
    return zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the word count of each text."""
    data, offsets = flatten_bytes(texts)
    in_word = np.concatenate([[False], _IN_WORD[data], [False]])
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    return word_hashes(data, starts, ends), np.diff(np.searchsorted(starts, offsets))


class _Sketches:
    """Distinct shingle hashes for a slice of texts, from which MinHash signatures of any length can be derived."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        words, counts = _hash_words(texts)
        self.shingle_words = shingle_words
        self.n_words = counts
        # Zero-pad each text so that a short one still has room for its single shingle.
        starts = np.cumsum(counts + shingle_words) - counts - shingle_words
        padded = np.zeros(len(words) + shingle_words * (len(counts) + 1), np.uint64)
        padded[expand_ranges(starts, counts)] = words
        hashes = np.zeros(len(padded) - shingle_words, np.uint64)
        for shift in range(shingle_words):
            # Exclude padding from a short text's hash so that it matches the same words shingled from a longer text.
            finished_starts = starts[counts <= shift]
            finished_hashes = hashes[finished_starts]
            hashes = combine_hashes(hashes, padded[shift : shift + len(hashes)])
            hashes[finished_starts] = finished_hashes

        n_shingles = np.maximum(counts - shingle_words + 1, counts > 0)
        row_ids = np.repeat(np.arange(len(counts), dtype=np.uint64), n_shingles)
        keys = np.sort(
            row_ids << _HASH_BITS
            | hashes[expand_ranges(starts, n_shingles)] >> 64 - _HASH_BITS
        )
        keys = keys[is_run_start(keys)]
        self.rows = (keys >> _HASH_BITS).astype(np.int64)
        self.hashes = keys & (1 << _HASH_BITS) - 1
        # Partition p holds the texts with 2**(p - 1) to 2**p - 1 distinct shingles.
        self.partitions = np.frexp(np.bincount(self.rows, minlength=len(counts)))[1]
        # A hash is the minimum of its bin if it differs from the previous hash in any bit of the bin index.
        self.leads = np.full(len(keys), 1 << _HASH_BITS, np.uint64)
        self.leads[1:] = keys[1:] ^ keys[:-1]


def _select_index_shingles(
    hashes: np.ndarray, rows: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per shingle, whether to index it and its item's minimum indexed overlap with a containing document.

    An item's most frequent shingles are dropped first, and always fewer than the required overlap. Overlaps are rounded
    down to a few values per size partition, because each value needs a lookup table. ``rows`` must be sorted.
    """
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    frequencies = counts[inverse]
    sizes = np.bincount(rows)
    ranks = np.empty(len(rows), np.int64)
    ranks[np.lexsort((-frequencies, rows))] = (
        np.arange(len(rows)) - (np.cumsum(sizes) - sizes)[rows]
    )

    def min_overlap(n_shingles: np.ndarray) -> np.ndarray:
        rounded = np.rint(threshold * n_shingles)
        return rounded + (rounded / np.maximum(n_shingles, 1) < threshold)

    def floor_pow2(values: np.ndarray) -> np.ndarray:
        return np.ldexp(0.5, np.frexp(values)[1])

    required = min_overlap(sizes)
    is_indexed = (frequencies <= _MAX_SHARERS) | (ranks >= required[rows] - 1)
    remaining = required - np.bincount(rows[~is_indexed], minlength=len(sizes))
    partition_min = min_overlap(floor_pow2(sizes))
    return (
        is_indexed,
        np.where(
            remaining >= partition_min, partition_min, floor_pow2(remaining)
        ).astype(np.int32)[rows],
    )


class _ItemIndex:
    """Index over a block of items, with sorted hashes per shingle length, size partition and minimum overlap."""

    def __init__(self, items: pa.Table, rule: Containment):
        self._rule = rule
        self._ids = items["item_id"].to_pylist()
        self._texts = _normalised(items["text"].combine_chunks())
        slices, word_counts = [], []
        for start, end in text_ranges(self._texts):
            part = _Sketches(self._texts[start:end], rule.shingle_words)
            slices.append(
                (
                    part.hashes,
                    part.leads,
                    (part.rows + start).astype(np.int32),
                    part.partitions[part.rows],
                )
            )
            word_counts.append(part.n_words)
        hashes, leads, rows, partitions = map(np.concatenate, zip(*slices))
        n_words = np.minimum(np.concatenate(word_counts), rule.shingle_words)
        self._lengths = np.where(
            n_words >= rule.min_item_words, n_words, rule.shingle_words
        ).astype(np.int32)
        is_indexed, min_overlaps = _select_index_shingles(hashes, rows, rule.threshold)
        by_hash = np.flatnonzero(is_indexed)[np.argsort(hashes[is_indexed])]
        self._tables = {}
        for partition in np.unique(partitions).tolist():
            partition_entries = by_hash[partitions[by_hash] == partition]
            for overlap in np.unique(min_overlaps[partition_entries]).tolist():
                entries = partition_entries[min_overlaps[partition_entries] == overlap]
                lengths = self._lengths[rows[entries]]
                for length in np.unique(lengths).tolist():
                    idx = entries[lengths == length]
                    self._tables.setdefault(length, {})[partition, overlap] = (
                        hashes[idx],
                        leads[idx],
                        rows[idx],
                    )

    def search(self, texts: pa.Array) -> list[list[dict]]:
        """Return the items contained in each text of a slice."""
        texts = _normalised(texts)
        matches: list[list[dict]] = [[] for _ in range(len(texts))]
        for size in self._tables:
            for row, items in self._candidates(_Sketches(texts, size)).items():
                item_shingles = {
                    item: set(_shingles(self._texts[item].as_py(), size))
                    for item in sorted(items)
                }
                shared = (
                    set()
                    .union(*item_shingles.values())
                    .intersection(_shingles(texts[row].as_py(), size))
                )
                for item, shingles in item_shingles.items():
                    if (
                        containment := len(shingles & shared) / len(shingles)
                    ) >= self._rule.threshold:
                        matches[row].append(
                            {"item_id": self._ids[item], "containment": containment}
                        )
        return matches

    def _candidates(self, documents: _Sketches) -> dict[int, set[int]]:
        candidates: dict[int, set[int]] = {}
        sizes = range(documents.partitions.max(initial=0) + 1)
        for (partition, overlap), (hashes, leads, items) in self._tables[
            documents.shingle_words
        ].items():
            width_by_size = np.array(
                [_bin_width(self._rule, size, partition, overlap) for size in sizes],
                np.uint64,
            )
            widths = width_by_size[documents.partitions][documents.rows]
            signature = np.flatnonzero(documents.leads >= widths)
            starts = np.searchsorted(hashes, documents.hashes[signature])
            in_index = hashes.take(starts, mode="clip") == documents.hashes[signature]
            hits = signature[in_index]
            starts = starts[in_index]
            counts = np.searchsorted(hashes, documents.hashes[hits], "right") - starts
            hits = np.repeat(hits, counts)
            entries = expand_ranges(starts, counts)
            is_bin_min = leads[entries] >= widths[hits]
            for row, item in zip(
                documents.rows[hits[is_bin_min]].tolist(),
                items[entries[is_bin_min]].tolist(),
            ):
                candidates.setdefault(row, set()).add(item)
        return candidates


def _assign_blocks(items: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each item a ``block`` number. A block holds at most ``block_bytes`` plus one item."""
    sized = items.withColumn("size", F.octet_length("text") + _ITEM_OVERHEAD_BYTES)
    if (sized.agg(F.sum("size")).first()[0] or 0) <= block_bytes:
        return items.withColumn("block", F.lit(0).cast("long"))
    bucketed = sized.withColumn(
        "bucket", F.pmod(F.xxhash64("item_id", "text"), F.lit(_ITEM_BUCKETS))
    )
    with_totals = with_running_total(
        bucketed, "size", [], "bucket", ["item_id", "text"]
    )
    return with_totals.select(
        *items.columns,
        F.floor((F.col("running_total") - 1) / block_bytes).alias("block"),
    )


def _build_index_parts(blocks: DataFrame, rule: Containment) -> DataFrame:
    """Build an ``_ItemIndex`` per ``block`` on the executors, as pickled ``content`` parts with ``start`` offsets."""

    def build_index(items: pa.Table) -> pa.Table:
        content = pickle.dumps(_ItemIndex(items, rule), pickle.HIGHEST_PROTOCOL)
        starts = range(0, len(content), _PART_BYTES)
        parts = [content[start : start + _PART_BYTES] for start in starts]
        return pa.table(
            {
                "block": [items["block"][0].as_py()] * len(parts),
                "start": starts,
                "content": parts,
            }
        )

    return blocks.groupBy("block").applyInArrow(
        build_index, "block long, start long, content binary"
    )


def _broadcast_index(parts: DataFrame, block: int) -> Broadcast:
    block_parts = parts.where(F.col("block") == block).toArrow().sort_by("start")
    return parts.sparkSession.sparkContext.broadcast(
        pickle.loads(b"".join(block_parts["content"].to_pylist()))
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: Containment = Containment(),
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
    matches_col: str = "matches",
) -> DataFrame:
    """Add an array of (``item_id``, ``containment``) for the benchmark items in each full text, sorted by id.

    ``benchmark`` needs ``item_id`` and ``text`` columns. Words are runs of letters and digits, compared
    case-insensitively, so changed punctuation or line breaks do not prevent a match. In scripts without spaces, such as
    Chinese, Japanese and Thai, each character is a word. See ``Containment`` for items shorter than a shingle.
    Text that is null or has no words matches nothing. Ids may be null. Duplicate documents are kept, duplicate items
    are reported once, and empty inputs produce no rows or no matches. Invalid UTF-8 bytes are read as U+FFFD.

    Executors index the benchmark in blocks of ``block_bytes``. With one block, documents are not shuffled. With
    several, each index is broadcast in turn for one scan and destroyed once its small set of matches is materialised.
    The matches are then joined back to the documents.
    """
    spark = documents.sparkSession
    ship_package(spark)
    items = benchmark.select("item_id", sanitize_utf8("text").alias("text"))
    result_type = (
        f"array<struct<item_id: {dict(items.dtypes)['item_id']}, containment: double>>"
    )
    id_type = to_arrow_type(items.schema["item_id"].dataType)
    arrow_type = pa.list_(pa.struct({"item_id": id_type, "containment": pa.float64()}))
    text = sanitize_utf8(text_col)

    def search_index(index: Broadcast) -> Column:
        @F.arrow_udf(result_type)
        def contained_items(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(index.value.search(texts), arrow_type)
                for texts in text_slices(batches)
            )

        return contained_items(text)

    no_matches = F.array().cast(result_type)
    digest_col = unique_column_name(documents, "digest")
    hits_col = unique_column_name(documents, "more")
    with_digest = documents.withColumn(digest_col, F.sha2(text, 256))
    with Steps(spark) as steps:
        parts = steps.store(
            _build_index_parts(_assign_blocks(items, block_bytes), rule)
        )
        blocks = [
            row.block for row in parts.where("start = 0").select("block").collect()
        ]
        if len(blocks) <= 1:
            matches = (
                search_index(_broadcast_index(parts, blocks[0]))
                if blocks
                else no_matches
            )
            return documents.withColumn(
                matches_col, F.sort_array(F.array_distinct(matches))
            )
        hits = []
        for block in blocks:
            index = _broadcast_index(parts, block)
            try:
                hits.append(
                    steps.store(
                        with_digest.select(
                            digest_col, F.explode(search_index(index)).alias(hits_col)
                        )
                    )
                )
            finally:
                index.destroy()
        hits_by_digest = stored(
            union_all(hits)
            .groupBy(digest_col)
            .agg(F.collect_set(hits_col).alias(hits_col))
        )
    joined = with_digest.join(hits_by_digest, digest_col, "left")
    return joined.withColumn(
        matches_col, F.sort_array(F.coalesce(hits_col, no_matches))
    ).drop(digest_col, hits_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: Containment = Containment(),
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a benchmark item, leaving the rest unchanged."""
    matches_col = unique_column_name(documents, "matches")
    with_matches = find_contamination(
        documents, benchmark, rule, text_col, matches_col=matches_col
    )
    return with_matches.where(F.size(matches_col) == 0).drop(matches_col)
