import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import count_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    apply_random_edits,
    prose,
    table,
    with_extra_columns,
)
from tripstar.llm import queries
from tripstar.llm.anchors import Windows, find_anchors
from tripstar.llm.arrays import flatten_bytes
from tripstar.llm.deep_shallow import sort_suffixes
from tripstar.llm.suffix_dedup import find_repeats, remove_repeats, remove_spans


def brute_force_spans(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[offset : offset + length]
        for text in texts
        for offset in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for offset in range(len(text) - length + 1):
            if counts[text[offset : offset + length]] > 1:
                repeat_mask[offset : offset + length] = b"x" * length
        yield doc_id, text, tuple(
            match.span() for match in re.finditer(b"x+", repeat_mask)
        )


def assert_matches_brute_force(spark, rows, length, **options):
    actual_rows = find_repeats(documents(spark, rows), length, **options).collect()
    actual_spans = (
        (row.doc_id, tuple(map(tuple, row.repeated_spans))) for row in actual_rows
    )
    assert count_rows(actual_spans) == count_rows(
        (doc_id, spans) for doc_id, _, spans in brute_force_spans(rows, length)
    )


@given(
    st.lists(
        st.lists(
            st.sampled_from([b"\x00", b"a", b"b", b"\xff", b"a" * 30]), max_size=6
        ).map(b"".join)
    )
)
def test_deep_shallow_sort_matches_builtin_sort(strings):
    order = sort_suffixes(strings, list(range(len(strings))))
    assert sorted(order) == list(range(len(strings))) and [
        strings[i] for i in order
    ] == sorted(strings)


def test_corpus_deduplication_matches_brute_force(spark, corpus_dir, corpus):
    expected = []
    for doc_id, text, spans in brute_force_spans(corpus, 200):
        deduplicated = bytearray(text)
        for start, end in reversed(spans):
            del deduplicated[start:end]
        expected.append(
            (
                doc_id,
                len(text),
                len(text) - len(deduplicated),
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    assert count_rows(queries.suffix_array_dedup(spark, corpus_dir)) == count_rows(
        expected
    )


def test_repeats_require_200_bytes_and_do_not_cross_document_boundaries(spark):
    long_text, short_text, split_text = (
        random.Random(seed).randbytes(100).hex() for seed in range(3)
    )
    rows = [
        (1, f"A{long_text}B"),
        (2, f"CC{long_text}"),
        (3, f"D{short_text[1:]}E"),
        (4, f"F{short_text[1:]}G"),
    ]
    rows += [(5, split_text), (6, split_text[:100]), (7, split_text[100:])]
    spans_by_doc = {
        row.doc_id: row.repeated_spans
        for row in find_repeats(documents(spark, rows).coalesce(1)).collect()
    }
    assert {doc_id: spans for doc_id, spans in spans_by_doc.items() if spans} == {
        1: [(1, 201)],
        2: [(2, 202)],
    }


def test_edge_cases_match_brute_force(spark):
    assert_matches_brute_force(spark, EDGE_CASE_DOCUMENTS, 200)


@pytest.mark.parametrize(
    ("length", "max_bucket"), [(8, 2048), (17, 3), (40, 2048), (40, 2)]
)
def test_periodic_small_alphabet_texts_match_brute_force(
    spark, set_conf, length, max_bucket
):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    rng = random.Random(length)
    units = ["a", "b", "ab", "abc", "c" * 9, "abcabd", "é"]
    sequences = (rng.choices(units, k=rng.randrange(30)) for _ in range(120))
    rows = [
        (doc_id, "".join(unit * rng.choice([1, 1, 2, 30]) for unit in sequence))
        for doc_id, sequence in enumerate(sequences)
    ]
    assert_matches_brute_force(spark, rows, length, max_bucket=max_bucket)


def test_splitting_oversized_buckets_preserves_all_matches(spark):
    passage = prose(1, 60)
    short_passage = prose(2, 100)[:175]
    base_text = prose(3, 200)
    rows = [
        (
            i,
            f"{prose(100 + i, 30)} {(passage, short_passage)[i % 2]} {prose(300 + i, 30)}",
        )
        for i in range(150)
    ]
    rows += [(500 + i, apply_random_edits(base_text, i, 3)) for i in range(40)]
    assert_matches_brute_force(spark, rows, 200, max_bucket=8)


@pytest.mark.parametrize(
    "unit",
    ["a", "word ", prose(1, 9), prose(2, 50_000), "-" * 70 + prose(3, 40)],
    ids=len,
)
def test_anchors_are_sparse_across_text_patterns(unit):
    text = unit * (1_000_000 // len(unit))
    assert (
        len(find_anchors(*flatten_bytes(pa.array([text])), Windows.of(200))["row"])
        < len(text) / 25
    )


def test_remove_repeats_preserves_character_boundaries_nulls_and_extra_columns(spark):
    passage = prose(5, 60)
    rows = [
        (1, f"xé{passage}äy"),
        (2, f"zũ{passage}öw"),
        (3, None),
        (4, passage),
        (5, ""),
    ]
    input_df = with_extra_columns(documents(spark, rows), "key repeated_spans id start")
    deduplicated_df = remove_repeats(input_df, drop_emptied=True)
    assert deduplicated_df.columns == input_df.columns
    assert count_rows(deduplicated_df) == count_rows(
        (*row, *["extra"] * 4) for row in [(1, "xy"), (2, "zw"), (3, None), (5, "")]
    )


def test_remove_spans_handles_offsets_inside_multibyte_characters(spark):
    text = "a🙂é語b"
    encoded = text.encode()
    bounds = list(combinations(range(12), 4))
    rows = [
        (text, [{"start": a, "end": b}, {"start": c, "end": d}])
        for a, b, c, d in bounds
    ]
    removal_exprs = [
        remove_spans(F.col("text"), F.col("spans"), whole_characters)
        for whole_characters in (False, True)
    ]
    actual = (
        table(spark, rows, "text string, spans array<struct<start: int, end: int>>")
        .select(removal_exprs)
        .collect()
    )
    expected_segments = [
        (encoded[:a], encoded[b:c], encoded[d:]) for a, b, c, d in bounds
    ]
    assert actual == [
        (
            b"".join(segments),
            "".join(segment.decode(errors="ignore") for segment in segments).encode(),
        )
        for segments in expected_segments
    ]


def test_finds_repeat_spanning_chunks_of_long_document(spark):
    passage = random.Random(1).randbytes(750_000).hex()
    (row,) = (
        find_repeats(documents(spark, [(1, f"X{passage}Y{passage}Z")]))
        .select("repeated_spans")
        .collect()
    )
    assert row.repeated_spans == [(1, 1_500_001), (1_500_002, 3_000_002)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
