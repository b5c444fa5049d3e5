import random
import re
import string

import numpy as np
import pytest
import xxhash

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
from tripstar.llm.components import component_roots
from tripstar.llm.jobs import Steps
from tripstar.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    near_duplicate_groups,
)

TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(TO_LOWER))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_groups(fingerprints, max_distance=4):
    """Map each fingerprint to its connected component, linking pairs within Hamming distance ``max_distance``."""
    groups = []
    for fingerprint in set(fingerprints):
        adjacent_groups = [
            group
            for group in groups
            if any(
                ((fingerprint ^ member) % 2**64).bit_count() <= max_distance
                for member in group
            )
        ]
        groups = [group for group in groups if group not in adjacent_groups] + [
            {fingerprint}.union(*adjacent_groups)
        ]
    return {member: group for group in groups for member in group}


def expected_rows(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = brute_force_groups(value for _, value in fingerprints)
    for doc_id, value in fingerprints:
        member_ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in groups[value] and other_id is not None
        ]
        yield doc_id, value, min(member_ids, default=None)


def test_corpus_groups_match_brute_force(spark, corpus_dir, corpus):
    expected = (
        (doc_id, f"{fingerprint:016x}", min_doc_id)
        for doc_id, fingerprint, min_doc_id in expected_rows(corpus)
    )
    assert count_rows(queries.simhash_groups(spark, corpus_dir)) == count_rows(expected)


def test_handles_edge_cases_and_column_name_collisions(spark):
    actual = near_duplicate_groups(
        with_extra_columns(
            documents(spark, EDGE_CASE_DOCUMENTS), "key fingerprint root"
        )
    ).collect()
    assert count_rows(
        (row[0], row[1] % 2**64, row[2]) for row in actual
    ) == count_rows(expected_rows(EDGE_CASE_DOCUMENTS))


@pytest.mark.parametrize(
    "max_distance, n_segments, tile_size",
    [(4, 3, 1024), (4, 2, 1024), (4, 3, 16), (1, 3, 4)],
)
def test_clustering_has_no_false_negatives_or_positives(
    spark, set_conf, max_distance, n_segments, tile_size
):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    rng = random.Random(max_distance)

    def flip_random_bits(value, n_bits, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), n_bits))

    base_fingerprints = [rng.getrandbits(64) for _ in range(300)]
    boundary_variants = [
        flip_random_bits(value, max_distance + i % 2)
        for i, value in enumerate(base_fingerprints)
    ]
    dense_cluster = [
        flip_random_bits(base_fingerprints[0], rng.randint(1, 6), bit_width=30)
        for _ in range(400)
    ]
    fingerprints = (
        np.array(base_fingerprints + boundary_variants + dense_cluster, np.uint64)
        .view(np.int64)
        .tolist()
    )
    fingerprints_df = table(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    groups = brute_force_groups(fingerprints, max_distance)
    expected = [
        (value, min(group)) for value, group in groups.items() if value != min(group)
    ]
    with Steps(spark) as steps:
        assert count_rows(
            cluster_fingerprints(
                fingerprints_df, steps, max_distance, n_segments, tile_size
            )
        ) == count_rows(expected)


def test_finds_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(400), 400)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (2000, leaf) for leaf in range(1000, 1500)
    ]
    with Steps(spark) as steps:
        roots = count_rows(
            component_roots(table(spark, edges, "high long, low long"), steps)
        )
    assert roots == count_rows(
        [(node, 0) for node in range(1, 400)]
        + [(node, 1000) for node in (*range(1001, 1500), 2000)]
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    long_text = prose(1, 3000)
    duplicate_text = prose(2, 50)
    null_id_text = prose(3, 50)
    rows = [
        (None, long_text),
        (5, apply_random_edits(long_text, 1)),
        (3, long_text.replace("b", "B")),
        (7, duplicate_text),
        (7, duplicate_text),
        (7, prose(4, 50)),
    ]
    rows += [(None, null_id_text), (None, null_id_text + " "), (8, None), (9, " ")]
    deduplicated_df = drop_near_duplicates(
        with_extra_columns(documents(spark, rows), "key root")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "key", "root"]
    assert count_rows(deduplicated_df.select("doc_id", "key")) == count_rows(
        (doc_id, "extra") for doc_id in (3, 7, 7, None, 8)
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
