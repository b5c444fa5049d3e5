"""Tests for invalid UTF-8, which can result from casting a crawled payload to string. The invalid text is synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import table
from tripstar.llm import (
    byte_bpe,
    crf,
    decontamination,
    html_extraction,
    suffix_dedup,
    token_files,
)
from tripstar.llm.queries import RANK_FILE, TOKENIZER_FILE
from tripstar.llm.word_cache import get_tokenizer_file

INVALID_UTF8 = "Un café: which river runs through the old town?".encode("latin-1")
SANITIZED_TEXT = INVALID_UTF8.decode(errors="replace")


@pytest.fixture
def texts(spark):
    """Return a DataFrame containing the invalid UTF-8 text and its sanitized equivalent."""
    df = table(
        spark,
        [(1, INVALID_UTF8), (2, SANITIZED_TEXT.encode())],
        "doc_id long, text binary",
    )
    return df.withColumn("text", F.col("text").cast("string")).coalesce(1)


def test_extracts_sanitized_main_text(texts):
    keep_all_model = crf.ChainModel({"first": 1.0}, [[0.0, 0.0], [0.0, 0.0]])
    extracted_df = html_extraction.extract_main_text(
        texts, keep_all_model, html_col="text"
    )
    assert [row.text for row in extracted_df.collect()] == [SANITIZED_TEXT] * 2


def test_detects_benchmark_items_in_invalid_utf8(spark, texts):
    items_df = table(
        spark,
        [(7, "Which river runs through the old town?")],
        "item_id long, text string",
    )
    benchmark_df = items_df.union(texts.filter("doc_id = 1"))
    matches_df = decontamination.find_contamination(texts, benchmark_df).select(
        "matches.item_id"
    )
    assert [row.item_id for row in matches_df.collect()] == [[1, 7]] * 2


def test_remove_spans_preserves_adjacent_invalid_bytes(spark):
    invalid_bytes = b"\x80" * 5
    schema_ddl = "text binary, spans array<struct<start: int, end: int>>"
    input_df = table(
        spark,
        [(b"head" + invalid_bytes + b"\x80cut" + invalid_bytes + b"tail", [(9, 13)])],
        schema_ddl,
    )
    remaining_text = suffix_dedup.remove_spans(
        F.col("text"), F.col("spans"), whole_characters=True
    )
    assert (
        input_df.select(remaining_text).first()[0]
        == b"head" + invalid_bytes + invalid_bytes + b"tail"
    )


def test_token_ids_decode_to_sanitized_text(texts):
    vocabulary = byte_bpe.ByteBpe.from_file(get_tokenizer_file(RANK_FILE))
    two_step_df = byte_bpe.decode(
        byte_bpe.encode(texts, vocabulary, verify=True), vocabulary
    )
    for decoded_df in (byte_bpe.round_trip(texts, vocabulary), two_step_df):
        assert [row.decoded for row in decoded_df.select("decoded").collect()] == [
            SANITIZED_TEXT.encode()
        ] * 2


def test_token_files_encode_sanitized_text(spark, texts, tmp_path):
    token_files.write_token_files(
        texts, str(tmp_path), get_tokenizer_file(TOKENIZER_FILE), end_id=0
    )
    invalid_row, sanitized_row = token_files.read_token_files(
        spark, str(tmp_path)
    ).collect()
    assert invalid_row.token_ids == sanitized_row.token_ids
