import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.comparing import count_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, prose, with_extra_columns
from tripstar.llm import queries
from tripstar.llm.token_files import read_token_files, write_token_files
from tripstar.llm.word_cache import get_tokenizer_file


def make_reference_encoder(name):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_file(name)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(autouse=True)
def several_parts(set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_corpus_round_trips_in_doc_id_order(spark, corpus_dir, corpus):
    encode = make_reference_encoder(queries.TOKENIZER_FILE)
    expected = []
    offset = 0
    for doc_id, text in sorted(corpus):
        token_ids = [*encode(text), 0]
        expected.append(
            (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        offset += len(token_ids)
    assert count_rows(queries.token_file_round_trip(spark, corpus_dir)) == count_rows(
        expected
    )


@pytest.mark.parametrize(
    ("name", "end_id"), [(queries.TOKENIZER_FILE, 50256), ("word_bpe_49k.json", 70000)]
)
def test_handles_edge_cases_and_column_name_collisions(spark, tmp_path, name, end_id):
    path = str(tmp_path / "token files")
    write_token_files(
        with_extra_columns(documents(spark, EDGE_CASE_DOCUMENTS), "start name"),
        path,
        get_tokenizer_file(name),
        end_id,
    )
    rows = read_token_files(spark, path).orderBy("start").collect()
    encode = make_reference_encoder(name)
    expected = (
        (doc_id, (*encode(text), end_id)) for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert count_rows((row.doc_id, tuple(row.token_ids)) for row in rows) == count_rows(
        expected
    )
    assert [row.doc_id for row in rows] == [None] * 3 + sorted(
        doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS if doc_id
    )
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows])[:-1],
    ]


def test_files_support_memmap_and_reader_enforces_manifest(spark, tmp_path):
    rows = [(doc_id, prose(doc_id, 20)) for doc_id in range(50)]
    write_token_files(
        documents(spark, rows[::-1]),
        str(tmp_path),
        get_tokenizer_file(queries.TOKENIZER_FILE),
        0,
    )
    actual = []
    for part_file in sorted(tmp_path.glob("*.bin")):
        token_ids, offsets = np.memmap(part_file, "<u2", "r"), np.memmap(
            part_file.with_suffix(".idx"), "<u8", "r"
        )
        actual += (
            doc_tokens.tolist()
            for doc_tokens in np.split(token_ids, offsets[1:-1].astype(int))
        )
    encode = make_reference_encoder(queries.TOKENIZER_FILE)
    assert actual == [[*encode(text), 0] for _, text in rows]

    # Simulate an orphaned file from a failed task attempt, then a truncated part file.
    (tmp_path / "part-000000-lost.bin").write_bytes(b"\x01")
    assert read_token_files(spark, str(tmp_path)).count() == len(rows)
    part_file.write_bytes(part_file.read_bytes()[:-2])
    with pytest.raises(Exception, match="sizes that the manifest gives"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_round_trips_and_overwrite_is_rejected(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path),
        get_tokenizer_file(queries.TOKENIZER_FILE),
        0,
    )
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(*args)
