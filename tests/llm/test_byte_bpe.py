import base64
import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import count_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, with_extra_columns
from tests.plans import get_initial_plan
from tripstar.llm import queries
from tripstar.llm.byte_bpe import ByteBpe, decode, encode, round_trip
from tripstar.llm.word_cache import SPLIT_PATTERN, WordCache, get_tokenizer_file

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXTS = st.text(
    st.sampled_from("  \n\n\t\r\x1c\x85\u00a0\u2003\u3000'sstle1½é€—語.!"), max_size=40
)


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def read_ranks(filename):
    pairs = map(bytes.split, get_tokenizer_file(filename).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_file(get_tokenizer_file(queries.RANK_FILE))


@pytest.fixture(scope="module")
def expected_ids():
    return make_reference_encoder(read_ranks(queries.RANK_FILE))


def test_corpus_matches_tiktoken_and_round_trips(
    spark, corpus_dir, corpus, expected_ids
):
    def make_expected_row(doc_id, text):
        ids = expected_ids(text)
        joined_ids = " ".join(map(str, ids))
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(part.encode()).hexdigest() for part in (joined_ids, text)),
        )

    result_df = queries.bpe_round_trip(spark, corpus_dir)
    assert get_initial_plan(result_df).count(
        "encode_and_decode"
    ) == 1 and "Exchange" not in get_initial_plan(result_df)
    assert count_rows(result_df) == count_rows(
        make_expected_row(*row) for row in corpus
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        EDGE_CASE_TEXTS | st.text(st.characters(max_codepoint=0x7FF)) | st.text(),
        max_size=6,
    )
)
def test_arbitrary_text_matches_tiktoken(vocabulary, expected_ids, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_unicode_character_classes_match_tiktoken(vocabulary, expected_ids):
    """An apostrophe is grouped with a preceding symbol, but starts a contraction after a letter or digit."""
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    ids = vocabulary.encode(pa.array(texts)).to_pylist()
    assert [
        text for text, actual_ids in zip(texts, ids) if actual_ids != expected_ids(text)
    ] == []


def test_encode_verified_raises_on_round_trip_mismatch(monkeypatch):
    vocabulary = ByteBpe(SINGLE_BYTE_RANKS)
    texts = pa.array(["ab", None, ""])
    assert vocabulary.encode_verified(texts).to_pylist() == [[97, 98], [], []]
    monkeypatch.setattr(vocabulary, "encode", lambda _: pa.array([[97], [98], []]))
    with pytest.raises(ValueError, match="don't decode"):
        vocabulary.encode_verified(texts)


def test_alternate_vocabulary_matches_tiktoken():
    texts = [text or "" for _, text in EDGE_CASE_DOCUMENTS]
    filename = "byte_bpe_multi_50k.tiktoken"
    ids = ByteBpe.from_file(get_tokenizer_file(filename)).encode(pa.array(texts))
    assert ids.to_pylist() == list(
        map(make_reference_encoder(read_ranks(filename)), texts)
    )


def test_merges_follow_rank_order_with_non_contiguous_ranks():
    vocabulary = ByteBpe(
        SINGLE_BYTE_RANKS | {b"bc": 300, b"ab": 400, b"aa": 500, b"xyz": 900}
    )
    ids = vocabulary.encode(pa.array(["abc", "aaa", "xyz", "xyzx"]))
    assert ids.to_pylist() == [[97, 300], [500, 97], [900], [120, 121, 122, 120]]
    assert vocabulary.decode(pa.array([[900, None, 0xC3], None])).to_pylist() == [
        b"xyz\xc3",
        b"",
    ]
    for unknown_id in (-1, 299, 901):
        with pytest.raises(ValueError, match="not in the vocabulary"):
            vocabulary.decode(pa.array([[unknown_id]]))


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})


@pytest.mark.parametrize("capacity", [1, 1000])
def test_cache_handles_overflow_and_hash_collisions(capacity):
    def encode_as_bytes(words):
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode_as_bytes, capacity)
    colliding_words = [f" {'a' * 8}{middle}{'z' * 8}" for middle in "xy"]
    for text in ("a b a", "b c", *colliding_words, "".join(colliding_words)):
        assert cache.encode(pa.array([text, None])).to_pylist() == [
            list(text.encode()),
            [],
        ]


def test_handles_edge_case_rows_and_conflicting_columns(
    spark, vocabulary, expected_ids
):
    input_df = with_extra_columns(
        documents(spark, EDGE_CASE_DOCUMENTS), "TOKEN_IDS decoded col"
    )
    result = decode(encode(input_df, vocabulary), vocabulary).collect()
    assert round_trip(input_df, vocabulary).collect() == result
    assert (
        decode(encode(input_df, vocabulary, verify=True), vocabulary).collect()
        == result
    )
    assert count_rows(
        (row.doc_id, tuple(row.token_ids), bytes(row.decoded), row.col)
        for row in result
    ) == count_rows(
        (doc_id, tuple(expected_ids(text or "")), (text or "").encode(), "extra")
        for doc_id, text in EDGE_CASE_DOCUMENTS
    )


def test_handles_empty_input(spark, vocabulary):
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).collect() == []
