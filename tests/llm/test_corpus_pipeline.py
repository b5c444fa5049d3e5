import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparing import count_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    apply_random_edits,
    prose,
    table,
    with_extra_columns,
)
from tripstar.llm.byte_bpe import ByteBpe, decode
from tripstar.llm.queries import RANK_FILE
from tripstar.llm.word_cache import get_tokenizer_file

BENCHMARK_ITEM = prose(99, 20)
CONFLICTING_COLUMNS = "key kept measures matches repeated_spans fingerprint a.b"


@pytest.fixture
def data_dir(spark, tmp_path):
    table(
        spark, [(1, BENCHMARK_ITEM), (None, None)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def counted(spark, rows):
    return documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, data_dir):
    clean_text = prose(1, 100)
    long_text = prose(2, 3000)
    shared_passage = f"Q{prose(3, 60)}"
    first_prefix = prose(4, 200)
    second_prefix = prose(5, 200)
    page_body = prose(6, 100)
    rows = [
        (1, clean_text),
        (2, " | ".join(prose(7, 50).split())),
        (3, f"Home | News | Sport\n{page_body}"),
        (4, long_text),
        (5, long_text),
        (6, apply_random_edits(long_text, 1)),
        (7, f"{first_prefix} {shared_passage}"),
        (8, f"{second_prefix}\n{shared_passage}"),
        (9, f"{prose(8, 200)} {BENCHMARK_ITEM}"),
        (10, None),
    ]
    counted(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    result = decode(
        corpus_pipeline.run(spark, data_dir),
        ByteBpe.from_file(get_tokenizer_file(RANK_FILE)),
    ).collect()
    expected = {
        1: clean_text,
        3: page_body,
        4: long_text,
        7: f"{first_prefix} ",
        8: f"{second_prefix}\n",
    }
    assert count_rows(
        (row.doc_id, row.decoded.decode()) for row in result
    ) == count_rows(expected.items())
    assert all(
        (row.n_chars, row.n_tokens) == (len(expected[row.doc_id]), len(row.token_ids))
        for row in result
    )


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, data_dir, name, stage
):
    input_df = with_extra_columns(
        counted(spark, EDGE_CASE_DOCUMENTS), CONFLICTING_COLUMNS
    )
    result_df = stage(spark, input_df, data_dir)
    n_expected = {
        "quality_rules": 7,
        "simhash_near_dedup": 12,
        "suffix_array_dedup": 11,
    }.get(name, len(EDGE_CASE_DOCUMENTS))
    assert count_rows(
        result_df.select([f"`{column}`" for column in CONFLICTING_COLUMNS.split()])
    ) == {("extra",) * 7: n_expected}
    if stage is not corpus_pipeline.encode_tokens:
        assert result_df.dtypes == input_df.dtypes


def test_handles_empty_input(spark, data_dir):
    counted(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_rerun_resumes_from_failed_stage(spark, corpus_dir, tmp_path, monkeypatch):
    started_stages = []

    def make_stage(name, condition):
        def filter_docs(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.filter(condition)

        return name, filter_docs

    first_stage = make_stage("long", "n_chars > 500")
    work_dir = str(tmp_path / "work")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_stage("short", "assert_true(n_chars < 0) IS NULL")],
    )
    with pytest.raises(PySparkException, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.run(spark, corpus_dir, work_dir)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, make_stage("short", "n_chars < 900")]
    )
    expected_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").filter(
        "n_chars BETWEEN 501 AND 899"
    )
    assert count_rows(corpus_pipeline.run(spark, corpus_dir, work_dir)) == count_rows(
        expected_df
    )
    assert started_stages == ["long", "short", "short"]
    with pytest.raises(FileExistsError, match="holds the results for"):
        corpus_pipeline.run(spark, str(tmp_path), work_dir)
