import random
import re
from collections import Counter

import pyarrow.parquet as pq

from tests.comparing import count_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, prose, with_extra_columns
from tests.plans import get_initial_plan
from tripstar.llm import queries
from tripstar.llm.quality import QualityRules, clean_documents, evaluate_quality

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
# Synthetic lines mapped to the rule each should fail, or None if it should pass.
LINE_CASES = {
    "Home | News | Sport | About us": "navigation",
    "Shop > Garden > Tools.": "navigation",
    "  Read more...": "navigation",
    "This site uses Cookies to work.": "boilerplate",
    "© 2020 Example. All rights reserved.": "boilerplate",
    "cheap shoes best price online": "punctuation",
    "Buy$$$ now### at*** once.": "punctuation",
    "WHAT!! A!! DEAL!!": "punctuation",
    "very very very very good good good.": "stutter",
    'She said: "It works."': None,
    "It costs $5 & is sold as is. Really": None,
    "The parts are as follows:": None,
    "これは文です。": None,
    "You can read more in the second chapter.": None,
    "He had had enough.": None,
    f"The court found that the privacy policy was void. {prose(1, 40)}": None,
    " \r": None,
}


def reference_metrics(doc_id, text):
    word_pattern, text = r"[^\x20\x09-\x0D]+", text or ""
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 20 or 100 * n_repeat > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat,
        failed,
    )


def test_corpus_matches_reference_metrics_and_labels(spark, corpus_dir, corpus):
    result_df = queries.line_quality(spark, corpus_dir)
    assert not re.search("Python|Arrow|Exchange", get_initial_plan(result_df))
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert count_rows(row[:7] for row in rows_by_id.values()) == count_rows(
        reference_metrics(*row) for row in corpus
    )
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())

    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    labelled_rows = [
        (label["quality"], rows_by_id[label["doc_id"]]) for label in labels
    ]
    high_quality_kept = [
        row.kept for quality, row in labelled_rows if quality and not row.base_failed
    ]
    low_quality_kept = [row.kept for quality, row in labelled_rows if not quality]
    assert sum(high_quality_kept) >= 0.99 * len(high_quality_kept) and sum(
        low_quality_kept
    ) <= 0.05 * len(low_quality_kept)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rng = random.Random(1)
    rows = EDGE_CASE_DOCUMENTS + [
        (i, " ".join(rng.choices(["a", "b", "a\n"], k=i))) for i in range(150)
    ]
    rows += [(200 + size, "x " * size) for size in (7, 8, 9)]
    result_df = evaluate_quality(
        with_extra_columns(documents(spark, rows), "measures KEPT n_words")
    )
    assert count_rows(result_df.select(*BASE_COLUMNS, "measures")) == count_rows(
        (*reference_metrics(*row), "extra") for row in rows
    )
    assert count_rows(
        result_df.filter("text IS NULL").select("clean_text", "lost_share", "kept")
    ) == {("", 0.0, False): 2}


def test_handles_very_long_document(spark):
    text = " ".join([prose(1, 500_000), prose(1, 18)])
    assert evaluate_quality(documents(spark, [(1, text)])).select(
        "n_words", "n_repeat_words"
    ).first() == (500_018, 36)


def test_each_rule_flags_expected_lines(spark):
    result = evaluate_quality(documents(spark, enumerate(LINE_CASES))).collect()
    assert {
        row.text: next(iter(row.failed_rules), None) for row in result
    } == LINE_CASES


def test_removes_failing_lines_then_drops_documents_over_max_lost_share(spark):
    body = f"{prose(1, 30)}\n\n{prose(2, 30)}"
    menu = " | ".join(prose(3, 40).split())
    rows = [
        (1, body),
        (2, f"Home | News | Sport\n{body}\nAll rights reserved."),
        (3, f"{menu}\n{body}"),
        (4, None),
    ]
    input_df = with_extra_columns(documents(spark, rows), "kept measures")
    assert count_rows(clean_documents(input_df)) == count_rows(
        [(1, body, "extra", "extra"), (2, body, "extra", "extra")]
    )
    lenient_df = clean_documents(
        input_df, QualityRules(max_lost_share=0.9, boilerplate_phrases=())
    )
    assert count_rows(lenient_df.select("text")) == {
        (body,): 2,
        (f"{body}\nAll rights reserved.",): 1,
    }


def test_handles_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
