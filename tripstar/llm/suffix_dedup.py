"""Exact substring deduplication with a sparse, bucketed suffix array.

A full suffix array would shuffle a row for every byte. This one indexes about one position in sixty:

1. Each window of ``min_length`` bytes selects a content-defined anchor, so identical windows select the same offset.
2. Anchors are bucketed by the bytes that follow them. Singleton buckets cannot contain a repeat and are dropped.
3. The surrounding text (context) is extracted for each remaining anchor. Contexts are counted and deduplicated.
4. Each bucket is deep-shallow sorted twice: by the suffixes that start at its anchors, and by the reversed text before
   them. A window is repeated if its anchor shares a long enough prefix with the same other anchor in both orders.

Hashes only determine bucket assignment; repeats are verified by comparing bytes. A bucket that is too large for one
task is split using more of the bytes that its windows share.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm.anchors import Windows, find_anchors
from tripstar.llm.arrays import flatten_bytes, text_ranges, rebatch_by_group
from tripstar.llm.deep_shallow import common_prefix_length, sort_suffixes
from tripstar.llm.jobs import (
    Steps,
    document_key,
    evaluate_once,
    let,
    ship_package,
    unique_column_name,
    stored,
    text_or_empty,
)
from tripstar.operators.relational import aggregate_for_skew_join

MIN_LENGTH = 200
MAX_BUCKET = 1024

# For very long texts, contexts are extracted one section at a time.
_SECTION_BYTES = 1 << 20
# Inclusive range of UTF-8 continuation bytes.
_UTF8_CONTINUATION_RANGE = b"\x80", b"\xbf"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def _extract_anchor_rows(
    batches: Iterator[pa.RecordBatch], windows: Windows
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in text_ranges(batch["text"]):
            anchors = find_anchors(*flatten_bytes(batch["text"][start:end]), windows)
            rows = anchors.pop("row") + start
            yield pa.record_batch(
                {name: batch[name].take(rows) for name in ("id", "text_hash")} | anchors
            )


def _occurrence_count() -> Column:
    """Return 2 if an anchor's context is known to occur more than once, otherwise 1."""
    return F.when(F.col("stretch") > 0, 2).otherwise(1)


def _find_shared_anchors(texts: DataFrame, windows: Windows, steps: Steps) -> DataFrame:
    """Collect the ``anchors`` of each document section, excluding those in singleton buckets."""
    flat_df = texts.select("key.*", "text")
    schema = f"id {dict(flat_df.dtypes)['id']}, text_hash long, position int, stretch int, bucket long"
    with Steps(texts.sparkSession) as local_steps:
        anchors = local_steps.store(
            flat_df.mapInArrow(partial(_extract_anchor_rows, windows=windows), schema)
        )
        shared_buckets = aggregate_for_skew_join(
            anchors, ["bucket"], F.sum(_occurrence_count()).alias("copies")
        ).filter("copies > 1")
        section = F.floor(F.col("position") / _SECTION_BYTES).alias("section")
        return steps.store(
            anchors.join(shared_buckets, "bucket", "left_semi")
            .groupBy(F.struct("id", "text_hash").alias("key"), section)
            .agg(
                F.sort_array(F.collect_set(F.struct("position", "stretch"))).alias(
                    "anchors"
                )
            )
        )


def _extract_contexts(anchors_df: DataFrame, windows: Windows) -> DataFrame:
    """Extract each anchor's ``context``, which starts at ``offset`` in its text, ``lead`` bytes before the anchor."""

    def slice_context(data: Column, anchor: Column) -> Column:
        lead = F.least(anchor["position"], F.lit(windows.choices - 1))
        offset = anchor["position"] - lead
        context = F.substring(data, offset + 1, lead + windows.length)
        fields = {
            "offset": offset,
            "stretch": anchor["stretch"],
            "lead": lead,
            "context": context,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    contexts = let(
        F.col("text").cast("binary"),
        lambda data: F.transform("anchors", lambda anchor: slice_context(data, anchor)),
    )
    return anchors_df.select(
        F.col("key").alias("owner"), F.inline(contexts)
    ).withColumn("copies", _occurrence_count())


def _assign_buckets(
    contexts: DataFrame, windows: Windows, *extra_keys: str
) -> DataFrame:
    """Add each context's ``bucket`` and a ``digest`` that identifies the context within that bucket."""
    core = F.substring("context", F.col("lead") + 1, windows.core)
    content = F.concat(
        F.concat_ws(" ", "bucket", "lead", F.lit("")).cast("binary"), "context"
    )
    bucketed_df = contexts.withColumn("bucket", F.xxhash64(*extra_keys, core))
    return bucketed_df.withColumn(
        "digest", F.unhex(F.substring(F.sha2(content, 256), 1, 32))
    )


def _split_contexts(contexts: DataFrame, windows: Windows) -> DataFrame:
    """Distribute each context's windows across narrower contexts whose anchors are ``windows.choices`` bytes apart.

    The new bucket key includes the parent bucket and the shift, so a window never matches itself in another context.
    """
    shifted_df = contexts.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), "lead", F.lit(windows.choices)))
    )
    anchor = F.col("lead") - F.col("shift")
    lead = F.least(anchor, F.lit(windows.choices - 1))
    subcontexts = shifted_df.select(
        "bucket",
        "shift",
        "copies",
        F.col("digest").alias("owner"),
        (anchor - lead).alias("offset"),
        lead.alias("lead"),
        F.substring("context", anchor - lead + 1, lead + windows.length).alias(
            "context"
        ),
    )
    return _assign_buckets(
        subcontexts.filter(F.length("context") >= windows.length),
        windows,
        "bucket",
        "shift",
    )


def _build_suffix_array(
    suffixes: Sequence[bytes], buckets: list[list[int]], known_prefix_len: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and longest common prefix (LCP) array bucket by bucket. LCP is -1 at each bucket start."""
    suffix_array, lcp = [], []
    for bucket in buckets:
        sorted_rows = sort_suffixes(suffixes, bucket, known_prefix_len)
        suffix_array += sorted_rows
        lcp.append(-1)
        lcp += (
            common_prefix_length(suffixes[left], suffixes[right])
            for left, right in pairwise(sorted_rows)
        )
    return np.array(suffix_array, np.int64), np.array(lcp, np.int32)


def _find_spans_in_buckets(
    batches: Iterator[pa.RecordBatch], windows: Windows
) -> Iterator[pa.RecordBatch]:
    """Yield the span of each context covered by repeated windows. It is contiguous, as they all contain the core."""
    for batch in rebatch_by_group(batches, "bucket"):
        contexts, leads = (
            batch["context"].to_numpy(zero_copy_only=False),
            batch["lead"].to_numpy(),
        )
        suffixes = [context[lead:] for context, lead in zip(contexts, leads.tolist())]
        reversed_prefixes = [
            context[:lead][::-1] for context, lead in zip(contexts, leads.tolist())
        ]
        rows_by_core = defaultdict(list)
        for row, bucket in enumerate(batch["bucket"].to_numpy().tolist()):
            rows_by_core[bucket, suffixes[row][: windows.core]].append(row)
        buckets = list(rows_by_core.values())
        rows, forward_lcp = _build_suffix_array(suffixes, buckets, windows.core)
        backward_rows, backward_lcp = _build_suffix_array(reversed_prefixes, buckets, 0)
        backward_ranks = np.argsort(backward_rows)[rows]

        sizes = np.fromiter(map(len, contexts), np.int32)
        is_duplicate = batch["copies"].to_numpy() > 1
        starts = np.where(is_duplicate, 0, sizes)
        ends = np.where(is_duplicate, sizes, 0)
        for n_before in range(windows.choices):
            # Windows starting n_before bytes before their anchors are equal if they share a run in both sort orders.
            n_after = windows.length - n_before
            run_ids = (
                np.cumsum(forward_lcp < n_after) << 32
                | np.cumsum(backward_lcp < n_before)[backward_ranks]
            )
            run_order = np.argsort(run_ids, kind="stable")
            ties = np.flatnonzero(np.diff(run_ids[run_order]) == 0)
            repeated_rows = rows[run_order[np.concatenate([ties, ties + 1])]]
            starts[repeated_rows] = np.minimum(
                starts[repeated_rows], leads[repeated_rows] - n_before
            )
            ends[repeated_rows] = np.maximum(
                ends[repeated_rows], leads[repeated_rows] + n_after
            )
        yield pa.record_batch(
            {"digest": batch["digest"], "start": starts, "end": ends}
        ).filter(starts < ends)


def _find_covered_spans(
    contexts: DataFrame, windows: Windows, max_bucket: int, steps: Steps
) -> DataFrame:
    """Return the contexts with repeated windows, plus the ``start`` and ``end`` of the covered span in ``owner``."""
    contexts = steps.store(contexts)
    distinct_df = steps.store(
        contexts.groupBy("bucket", "digest", "lead", "context").agg(
            F.sum("copies").alias("copies")
        )
    )
    skewed_buckets = steps.store(
        distinct_df.groupBy("bucket").count().filter(F.col("count") > max_bucket)
    )

    def compute_spans(df: DataFrame) -> DataFrame:
        bucketed_df = df.repartition("bucket").sortWithinPartitions("bucket")
        return bucketed_df.mapInArrow(
            partial(_find_spans_in_buckets, windows=windows),
            "digest binary, start int, end int",
        )

    # Base case: with one anchor choice, a bucket holds a single window and cannot be split further.
    if windows.choices == 1 or skewed_buckets.isEmpty():
        spans = compute_spans(distinct_df)
    else:
        narrowed = windows.narrowed()
        subspans = _find_covered_spans(
            _split_contexts(
                distinct_df.join(skewed_buckets, "bucket", "left_semi"), narrowed
            ),
            narrowed,
            max_bucket,
            steps,
        )
        merged_spans = subspans.groupBy("owner").agg(F.min("start"), F.max("end"))
        spans = compute_spans(
            distinct_df.join(skewed_buckets, "bucket", "left_anti")
        ).union(merged_spans)
    context_spans = contexts.drop("context").join(spans, "digest")
    return context_spans.withColumns(
        {bound: F.col("offset") + F.col(bound) for bound in ("start", "end")}
    )


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given their independently sorted starts and ends."""
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: (i == F.size(ends) - 1) | (end < F.get(starts, i + 1))
    )
    return F.arrays_zip(merged_starts, merged_ends).cast(_SPANS_TYPE)


def find_repeats(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_bucket: int = MAX_BUCKET,
    spans_col: str = "repeated_spans",
) -> DataFrame:
    """Add the maximal (start, end) UTF-8 byte spans covered by repeated substrings of ``min_length`` bytes.

    A substring is repeated if it also occurs at any other position, in the same text or another row, and all of its
    occurrences are marked. Substrings never cross document boundaries. Null, empty or too-short text therefore has no
    spans, and a long enough text in a duplicate row is a single span. Ids may be null or duplicated. Empty input
    returns no rows. ``max_bucket`` limits how many suffixes are sorted together and does not affect the result.
    ``documents`` is read three times and must be deterministic.
    """
    windows = Windows.of(min_length)
    ship_package(documents.sparkSession)
    texts = documents.select(
        document_key(id_col, text_col).alias("key"),
        text_or_empty(text_col).alias("text"),
    )
    key_col = unique_column_name(documents, "key")
    with Steps(documents.sparkSession) as steps:
        contexts = _extract_contexts(
            texts.join(_find_shared_anchors(texts, windows, steps), "key"), windows
        )
        covered_spans = _find_covered_spans(
            _assign_buckets(contexts, windows), windows, max_bucket, steps
        )
        span = F.struct("start", (F.col("end") + F.col("stretch")).alias("end"))
        spans = stored(
            covered_spans.groupBy("owner")
            .agg(F.collect_set(span).alias("spans"))
            .select(
                "owner",
                F.sort_array("spans.start").alias("starts"),
                F.sort_array("spans.end").alias("ends"),
            )
            .select(
                F.col("owner").alias(key_col),
                _merge_spans(F.col("starts"), F.col("ends")).alias(spans_col),
            )
        )
    annotated_df = (
        documents.withColumn(key_col, document_key(id_col, text_col))
        .drop(spans_col)
        .join(spans, key_col, "left")
    )
    return annotated_df.withColumn(
        spans_col, F.coalesce(spans_col, F.array().cast(_SPANS_TYPE))
    ).drop(key_col)


def remove_spans(text: Column, spans: Column, whole_characters: bool = False) -> Column:
    """Return the text's UTF-8 bytes with the given spans removed, or null if the text is null.

    A span can start or end inside a multi-byte character. With ``whole_characters``, the entire character is removed.
    If there is no character boundary nearby because the bytes are not valid UTF-8, the span is removed as is.
    """

    def strip_spans(data: Column) -> Column:
        def align_offset(offset: Column, direction: int) -> Column:
            if not whole_characters:
                return offset
            candidates = (offset + direction * step for step in range(4))
            boundaries = (
                F.when(
                    ~F.substring(data, pos + 1, 1).between(*_UTF8_CONTINUATION_RANGE),
                    pos,
                )
                for pos in candidates
            )
            return F.coalesce(*boundaries, offset)

        starts = F.array_prepend(
            F.transform(spans, lambda span: align_offset(span["end"], 1)), 0
        )
        ends = F.array_append(
            F.transform(spans, lambda span: align_offset(span["start"], -1)),
            F.length(data),
        )
        # ``array_join`` only accepts strings, but neither it nor the casts validate the bytes.
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.when(data.isNotNull(), F.array_join(parts, "").cast("binary"))

    return let(text.cast("binary"), strip_spans)


def remove_repeats(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from each text, leaving valid UTF-8. Null text stays null.

    All rows are kept unless ``drop_emptied`` is set, which drops rows that the removal leaves empty or whitespace-only.
    """
    spans_col = unique_column_name(documents, "repeated_spans")
    annotated_df = find_repeats(
        documents, min_length, id_col, text_col, spans_col=spans_col
    )
    deduped_text = remove_spans(
        F.col(text_col), F.col(spans_col), whole_characters=True
    ).cast("string")
    deduped_df = annotated_df.withColumn(text_col, evaluate_once(deduped_text))
    is_emptied = (F.size(spans_col) > 0) & ~F.col(text_col).rlike(r"\S")
    return (deduped_df.filter(~is_emptied) if drop_emptied else deduped_df).drop(
        spans_col
    )
