import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import count_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    apply_random_edits,
    prose,
    table,
    with_extra_columns,
)
from tests.plans import get_initial_plan
from tripstar.llm import decontamination, queries
from tripstar.llm.decontamination import (
    BLOCK_BYTES,
    Containment,
    drop_contaminated,
    find_contamination,
)


def benchmark(spark, items):
    return table(spark, items, "item_id long, text string")


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").casefold())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_matches(rows, items, threshold=0.8):
    shingled_items = [
        (item_id, item_shingles)
        for item_id, text in items
        if (item_shingles := shingles(text))
    ]
    for doc_id, text in rows:
        doc_shingles = shingles(text)
        scores = (
            (item_id, len(item_shingles & doc_shingles) / len(item_shingles))
            for item_id, item_shingles in shingled_items
        )
        yield doc_id, frozenset(pair for pair in scores if pair[1] >= threshold)


def collect_matches(result_df):
    return count_rows(
        (row.doc_id, frozenset(map(tuple, row.matches))) for row in result_df.collect()
    )


def test_corpus_matches_brute_force(spark, corpus_dir, corpus):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    ]
    expected = [
        (
            doc_id,
            bool(matches),
            len(matches),
            max((containment for _, containment in matches), default=0.0),
        )
        for doc_id, matches in brute_force_matches(corpus, items)
    ]
    result_df = queries.benchmark_contamination(spark, corpus_dir)
    assert get_initial_plan(result_df).count(
        "contained_items"
    ) == 1 and "Exchange" not in get_initial_plan(result_df)
    assert any(row[1] for row in expected) and count_rows(result_df) == count_rows(
        expected
    )


@pytest.mark.parametrize(
    ("threshold", "block_bytes"), [(0.8, BLOCK_BYTES), (0.5, BLOCK_BYTES), (0.8, 8000)]
)
def test_matches_brute_force_across_item_and_document_sizes(
    spark, threshold, block_bytes
):
    items = [(i, prose(i, (5, 6, 9, 15, 30, 60, 300)[i % 7])) for i in range(42)]
    rows = [
        (
            i,
            f"{prose(1000 + i, (0, 30, 500, 8000)[i % 4])}\n{apply_random_edits(items[i % 42][1], i, i % 5 // 2)} The end.",
        )
        for i in range(210)
    ]
    rule = Containment(threshold=threshold)
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), rule, block_bytes=block_bytes
    )
    assert collect_matches(result_df) == count_rows(
        brute_force_matches(rows, items, threshold)
    )


@pytest.mark.parametrize("threshold", [0.7, 0.8, 1.0])
def test_templated_items_match_brute_force(spark, threshold):
    template = prose(1, 32)
    items = [(i, f"{template} {prose(100 + i, i % 20)}") for i in range(120)]
    rows = [
        (
            i,
            f"{prose(1000 + i, (0, 40, 3000)[i % 3])} {apply_random_edits(text, i, i % 2)}",
        )
        for i, text in items
    ]
    result_df = find_contamination(
        documents(spark, rows),
        benchmark(spark, items),
        Containment(threshold=threshold),
    )
    assert collect_matches(result_df) == count_rows(
        brute_force_matches(rows, items, threshold)
    )


def test_common_phrase_alone_yields_no_candidates():
    phrase, rule = prose(1, 15), Containment()
    items = [f"{phrase} {prose(100 + i, 20)}" for i in range(2000)]
    index = decontamination._ItemIndex(
        pa.table({"item_id": range(len(items)), "text": items}), rule
    )
    texts = decontamination._normalised(
        pa.array([f"{prose(2, 200)} {phrase}", f"{prose(3, 200)} {items[7]}"])
    )
    candidates = index._candidates(decontamination._Sketches(texts, rule.shingle_words))
    assert list(candidates) == [1] and 7 in candidates[1] and len(candidates[1]) < 20


def test_detects_items_despite_case_punctuation_and_inserted_text(spark):
    item = "Straße " + prose(1, 49)
    words = item.split()
    rows = [
        (1, "“" + "!!\n".join(words).upper() + "”"),
        (2, " ".join([*words[:25], prose(2, 5000), *words[25:]])),
        (3, " ".join(words[:30])),
        (4, " ".join(reversed(words))),
    ]
    clean_df = drop_contaminated(
        with_extra_columns(documents(spark, rows), "matches"),
        benchmark(spark, [(1, item)]),
    )
    assert count_rows(clean_df) == count_rows((*row, "extra") for row in rows[2:])


def test_detects_embedded_items_shorter_than_shingle_size(spark):
    items = [
        (size, " ".join(f"item{size}word{i}" for i in range(size)))
        for size in (2, 3, 4, 5)
    ]
    contaminated_rows = [
        (size, f"{prose(1, n)} {text.upper()}, {prose(2, n)}")
        for size, text in items
        for n in (0, 1, 40, 8000)
    ]
    clean_rows = [(0, text.replace(" ", " and ", 1)) for _, text in items] + [
        (0, "item2word0"),
        (0, "item2word1"),
    ]
    result_df = find_contamination(
        documents(spark, contaminated_rows + clean_rows).coalesce(1),
        benchmark(spark, items),
    )
    expected = [(size, frozenset({(size, 1.0)})) for size, _ in contaminated_rows] + [
        (0, frozenset())
    ] * len(clean_rows)
    assert collect_matches(result_df) == count_rows(expected)


@pytest.mark.parametrize(("min_item_words", "inside"), [(1, [1, 2]), (2, [2]), (3, [])])
def test_item_below_min_words_matches_only_whole_document(min_item_words, inside):
    items = pa.table({"item_id": [1, 2], "text": ["river", "old town"]})
    index = decontamination._ItemIndex(
        items, Containment(min_item_words=min_item_words)
    )
    results = index.search(
        pa.array(["A river runs through the old town.", "River!", "Old town"])
    )
    assert [sorted(match["item_id"] for match in matches) for matches in results] == [
        inside,
        [1],
        [2],
    ]


def test_detects_embedded_items_in_unsegmented_scripts(spark):
    # The questions and surrounding text are synthetic.
    cases = [
        ("老师问我们", "哪条河流经老城？它有多长？", "没有人知道"),
        ("先生は", "旧市街のタワーはどこですか", "と聞いた"),
        ("ครูถามว่า", "แม่น้ำสายใดไหลผ่านเมืองเก่า", "ไม่มีใครรู้"),
        ("他说", "画蛇添足", "不好"),
    ]
    items = [(i, item) for i, (_, item, _) in enumerate(cases)]
    rows = [(i, "".join(case).replace("？", ",")) for i, case in enumerate(cases)]
    result_df = find_contamination(
        documents(spark, [*rows, (9, rows[0][1][::-1])]), benchmark(spark, items)
    )
    assert collect_matches(result_df) == count_rows(
        [*((i, frozenset({(i, 1.0)})) for i, _ in items), (9, frozenset())]
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 700])
def test_handles_edge_case_rows_and_conflicting_columns(spark, block_bytes):
    items = [
        (1, None),
        (2, ""),
        (3, "..."),
        (4, "one"),
        (5, "word"),
        (None, prose(12, 70)),
        *[(6, prose(10, 80))] * 2,
    ]
    input_df = with_extra_columns(
        documents(spark, EDGE_CASE_DOCUMENTS), "MATCHES digest more item_id"
    )
    result_df = find_contamination(
        input_df,
        with_extra_columns(benchmark(spark, items), "size doc_id"),
        block_bytes=block_bytes,
    )
    assert collect_matches(result_df) == count_rows(
        brute_force_matches(EDGE_CASE_DOCUMENTS, items)
    )
    assert count_rows(result_df.select("digest", "more", "item_id")) == {
        ("extra",) * 3: len(EDGE_CASE_DOCUMENTS)
    }


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 600])
def test_blocks_are_indexed_on_executors_and_broadcast_one_at_a_time(
    spark, monkeypatch, block_bytes
):
    original_broadcast = spark.sparkContext.broadcast
    broadcasts = []
    active_counts = []

    def broadcast_spy(value):
        broadcasts.append(original_broadcast(value))
        active_counts.append(
            sum(broadcast._jbroadcast.isValid() for broadcast in broadcasts)
        )
        return broadcasts[-1]

    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    # Workers re-import the module, so this patch only affects the driver.
    monkeypatch.setattr(
        decontamination,
        "_normalised",
        lambda texts: pytest.fail("items were indexed outside a task"),
    )
    items = [(i, prose(i, 400 if i == 3 else 20)) for i in range(8)]
    rows = [(i, f"{prose(100 + i, 50)} {text}") for i, text in items]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), block_bytes=block_bytes
    )
    assert collect_matches(result_df) == count_rows(brute_force_matches(rows, items))
    assert set(active_counts) == {1}
    if block_bytes < BLOCK_BYTES:
        assert len(broadcasts) > 1 and not any(
            broadcast._jbroadcast.isValid() for broadcast in broadcasts
        )


def test_multipart_index_preserves_all_items(spark):
    items = [(f"item{i}", prose(i, 40)) for i in range(2000)]
    assert sum(len(text) for _, text in items) > decontamination._PART_BYTES
    input_df = documents(spark, [(i, text) for i, (_, text) in enumerate(items)])
    result_df = find_contamination(
        input_df, table(spark, items, "item_id string, text string")
    )
    assert collect_matches(result_df) == count_rows(
        (i, frozenset({(item_id, 1.0)})) for i, (item_id, _) in enumerate(items)
    )


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            documents(spark, []), benchmark(spark, [(1, prose(1, 9))])
        ).collect()
        == []
    )
    assert drop_contaminated(
        documents(spark, EDGE_CASE_DOCUMENTS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_DOCUMENTS)
