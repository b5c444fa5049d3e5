"""Near-duplicate detection by SimHash fingerprints and multi-index hashing (Norouzi et al., 2012).

Fingerprints within a small Hamming distance are even closer in at least one segment. Each distinct fingerprint is
therefore indexed once per segment, and probes the values in a small Hamming ball around its own. Candidate pairs are
verified using the full distance. No match is missed, and tasks emit only edges that connect separate components.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm.arrays import (
    bounded_ranges,
    group_starts,
    expand_ranges,
    rebatch_by_group,
)
from tripstar.llm.components import component_roots
from tripstar.llm.jobs import (
    Steps,
    document_key,
    ship_package,
    unique_column_name,
    stored,
    text_or_empty,
)
from tripstar.operators.relational import aggregate_for_skew_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
TILE_SIZE = 1024

_BITS = 64
# Above roughly this many fingerprints, false positives with three segments cost more than the larger Hamming balls
# needed with two.
_TWO_SEGMENT_THRESHOLD = 1 << 30
_SHINGLES_PER_CHUNK = 1 << 16
_COMPARISONS_PER_CHUNK = 1 << 20
_BUCKET_KEYS = ["segment", "value"]
_TILE_KEYS = [*_BUCKET_KEYS, "entry_part", "probe_part"]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text. A bit is set if it is set in over half of the shingle hashes."""
    words = text.lower().split()
    size = min(shingle_words, len(words))
    n_shingles = len(words) - size + 1 if words else 0
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, n_shingles, _SHINGLES_PER_CHUNK):
        end = min(start + _SHINGLES_PER_CHUNK, n_shingles)
        shingles = map(
            b" ".join,
            zip(*(words[start + offset : end + offset] for offset in range(size))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", end - start
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.int32)
        )
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def _compute_fingerprints(text: Column, shingle_words: int) -> Column:
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


class _MultiIndex:
    """Splits fingerprints into segments, each with its own Hamming search radius.

    The sum of ``radius + 1`` over the indexed segments is ``max_distance + 1``, so two fingerprints outside the radius
    in every segment are more than ``max_distance`` apart.
    """

    def __init__(self, n_segments: int, max_distance: int):
        if not 2 <= n_segments <= _BITS or max_distance < 0:
            raise ValueError(
                "need 2 to 64 segments and a distance that is not negative"
            )
        self._segments = list(
            pairwise(-(-_BITS * index // n_segments) for index in range(n_segments + 1))
        )
        self._radii = [
            (max_distance - index) // n_segments
            for index in range(min(n_segments, max_distance + 1))
        ]

    def entries(self, fingerprints: DataFrame) -> DataFrame:
        values = [
            F.shiftrightunsigned("fingerprint", start).bitwiseAND(
                (1 << end - start) - 1
            )
            for start, end in self._segments[: len(self._radii)]
        ]
        return fingerprints.select(
            "fingerprint", F.posexplode(F.array(values)).alias(*_BUCKET_KEYS)
        )

    def probes(self, entries: DataFrame) -> DataFrame:
        """Explode each row into one probe per value in its Hamming ball.

        For two different values, only the lower needs to probe the higher.
        """
        masks = [
            [
                sum(1 << bit for bit in bits)
                for n in range(radius + 1)
                for bits in combinations(range(end - start), n)
            ]
            for (start, end), radius in zip(self._segments, self._radii)
        ]
        exploded_df = entries.withColumn(
            "flips",
            F.explode(F.lit(masks).cast("array<array<long>>")[F.col("segment")]),
        )
        probe_value = F.col("value").bitwiseXOR(F.col("flips"))
        return exploded_df.filter(probe_value >= F.col("value")).withColumn(
            "value", probe_value
        )


def _find_skewed_buckets(
    entries: DataFrame, index: _MultiIndex, tile_size: int
) -> DataFrame:
    """Find buckets with too many entries or probes, and compute how many parts to split each side into.

    Small buckets are excluded from the counts: the probes they contribute are bounded, however many of them fall
    within a Hamming ball.
    """
    bucket_sizes = (
        entries.groupBy(_BUCKET_KEYS).count().filter(F.col("count") > tile_size // 16)
    )
    entry_count = F.when(F.col("flips") == 0, F.col("count")).otherwise(0)
    return (
        index.probes(bucket_sizes)
        .groupBy(_BUCKET_KEYS)
        .agg(
            F.greatest(F.ceil(F.sum(entry_count) / tile_size), F.lit(1))
            .cast("int")
            .alias("entry_parts"),
            F.ceil(F.sum("count") / tile_size).cast("int").alias("probe_parts"),
        )
        .filter(F.col("probe_parts") > 1)
    )


def _salt_into_tiles(
    df: DataFrame, skewed_buckets: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Salt each row into one part of its own side, and replicate it across all parts of the other side."""
    own_parts, other_parts = (
        F.coalesce(f"{name}_parts", F.lit(1)) for name in (side, other_side)
    )
    return df.join(skewed_buckets, _BUCKET_KEYS, "left").select(
        *_BUCKET_KEYS,
        "fingerprint",
        F.lit(side == "probe").alias("is_probe"),
        F.pmod(F.hash("fingerprint"), own_parts).alias(f"{side}_part"),
        F.explode(F.sequence(F.lit(0), other_parts - 1)).alias(f"{other_side}_part"),
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Apply union-find to the node pairs in place, pointing every node at the smallest node in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each probe with its tile's entries, and yield a spanning forest of the pairs within ``max_distance``."""
    for batch in rebatch_by_group(batches, *_TILE_KEYS):
        fingerprints = batch["fingerprint"].to_numpy()
        is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
        nodes, row_to_node = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        bits = fingerprints.view(np.uint64)
        starts = group_starts(batch, _TILE_KEYS)
        probes = np.flatnonzero(is_probe)
        tiles = np.searchsorted(starts, probes, "right") - 1
        n_entries = np.add.reduceat(~is_probe, starts, dtype=np.int64)[tiles]
        for start, end in bounded_ranges(n_entries, _COMPARISONS_PER_CHUNK):
            left = np.repeat(probes[start:end], n_entries[start:end])
            right = expand_ranges(starts[tiles[start:end]], n_entries[start:end])
            is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
            _union_sets(
                roots, row_to_node[left[is_match]], row_to_node[right[is_match]]
            )
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"high": nodes[has_parent], "low": nodes[roots[has_parent]]}
        )


def cluster_fingerprints(
    fingerprints: DataFrame,
    steps: Steps,
    max_distance: int = MAX_DISTANCE,
    n_segments: int | None = None,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Map each non-root ``fingerprint`` to its ``root``, the smallest fingerprint in its connected component.

    ``n_segments`` does not affect the result, and its default depends on the number of distinct fingerprints. Buckets
    with more than ``tile_size`` entries or probes are split into tiles that are compared in separate tasks.
    """
    ship_package(fingerprints.sparkSession)
    distinct_df = steps.store(fingerprints.select("fingerprint").dropna().distinct())
    index = _MultiIndex(
        n_segments or (3 if distinct_df.count() < _TWO_SEGMENT_THRESHOLD else 2),
        max_distance,
    )
    entries = index.entries(distinct_df)
    skewed_buckets = steps.store(_find_skewed_buckets(entries, index, tile_size))
    tiles = _salt_into_tiles(entries, skewed_buckets, "entry", "probe").unionByName(
        _salt_into_tiles(index.probes(entries), skewed_buckets, "probe", "entry")
    )
    edges = (
        tiles.repartition(*_TILE_KEYS)
        .sortWithinPartitions(
            "value", "segment", "entry_part", "probe_part", "is_probe"
        )
        .mapInArrow(
            partial(_verify_tiles, max_distance=max_distance), "high long, low long"
        )
    )
    return component_roots(steps.store(edges), steps).withColumnRenamed(
        "node", "fingerprint"
    )


def _cluster_documents(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return each input row's ``key``, its ``fingerprint`` and the ``root`` fingerprint of its cluster."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    ship_package(documents.sparkSession)
    fingerprint_expr = _compute_fingerprints(
        text_or_empty(text_col), shingle_words
    ).alias("fingerprint")
    with Steps(documents.sparkSession) as steps:
        fingerprints = steps.store(
            documents.select(
                document_key(id_col, text_col).alias("key"), fingerprint_expr
            )
        )
        clustered_df = fingerprints.join(
            cluster_fingerprints(fingerprints, steps, max_distance),
            "fingerprint",
            "left",
        )
        return stored(
            clustered_df.withColumn("root", F.coalesce("root", "fingerprint"))
        )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Text is split on ASCII whitespace, and only A to Z are lowercased. All shingles count, including duplicates, and a
    text shorter than ``shingle_words`` is a single shingle. Null, empty or blank text has fingerprint 0 and is matched
    like any other. Duplicate rows are preserved. A null id is never the smallest, so ``component_id`` is null only if
    every id in the group is null. Other columns are ignored, and empty input returns no rows.
    """
    clustered_df = _cluster_documents(
        documents, shingle_words, max_distance, id_col, text_col
    )
    component_ids = aggregate_for_skew_join(
        clustered_df, ["root"], F.min("key.id").alias("component_id")
    )
    return clustered_df.join(component_ids, "root").select(
        F.col("key.id").alias(id_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per group from ``near_duplicate_groups``, preserving all columns.

    Keeps the row with the smallest id (nulls last), breaking ties by the smallest text hash. Among rows with the same
    id and text, an arbitrary one is kept.
    """
    clustered_df = _cluster_documents(
        documents, shingle_words, max_distance, id_col, text_col
    )
    key_col = unique_column_name(documents, "key")
    min_key = F.min(F.struct(F.col("key.id").isNull(), "key"))["key"]
    canonical_keys = stored(
        clustered_df.groupBy("root").agg(min_key.alias(key_col)).select(key_col)
    )
    deduped_df = documents.withColumn(
        key_col, document_key(id_col, text_col)
    ).dropDuplicates([key_col])
    return deduped_df.join(canonical_keys, key_col, "left_semi").drop(key_col)
