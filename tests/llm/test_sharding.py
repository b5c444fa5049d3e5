import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import count_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, with_extra_columns
from tripstar.llm import queries
from tripstar.llm.sharding import SlotMap, SlotMapStore, assign_shards, write_shards


@pytest.fixture
def store(spark, tmp_path):
    return SlotMapStore(spark, str(tmp_path / "map"))


def compute_shard_loads(slot_map, slot_bytes):
    shard_loads = [0] * slot_map.n_shards
    for shard, size in zip(slot_map.shards, slot_bytes):
        shard_loads[shard] += size
    return shard_loads


def assert_contiguous_positions(assignments):
    positions_by_shard = defaultdict(list)
    for shard, position in assignments:
        positions_by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_corpus_shards_are_balanced_by_bytes(spark, corpus_dir, corpus):
    rows = queries.slot_sharding(spark, corpus_dir).collect()
    expected = (
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in corpus
    )
    assert count_rows(row[:4] for row in rows) == count_rows(expected)
    assert_contiguous_positions((row.shard, row.slot) for row in rows)
    shard_loads = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(8)
    ]
    assert max(shard_loads) < 1.005 * min(shard_loads)


@given(
    st.lists(st.integers(0, 1000), min_size=9, max_size=60),
    st.integers(1, 9),
    st.integers(1, 9),
)
def test_rebalanced_shard_loads_differ_by_at_most_largest_slot(
    slot_bytes, old_n_shards, new_n_shards
):
    shard_loads = compute_shard_loads(
        SlotMap.first(old_n_shards, len(slot_bytes)).rebalanced(
            slot_bytes, new_n_shards, tolerance=0
        ),
        slot_bytes,
    )
    assert len(shard_loads) == new_n_shards and max(shard_loads) - min(
        shard_loads
    ) <= max(slot_bytes)


def test_adding_shard_causes_near_minimal_data_movement():
    rng = random.Random(1)
    slot_bytes = [rng.randint(500, 1500) for _ in range(4096)]
    old_map = SlotMap.first(8).rebalanced(slot_bytes, 8)
    new_map = old_map.rebalanced(slot_bytes, 9)
    assert new_map.version == old_map.version + 1
    assert (
        sum(slot_bytes[slot] for slot in new_map.moved_since(old_map))
        < 1.02 * sum(slot_bytes) / 9
    )
    assert new_map.rebalanced(slot_bytes, 9) is new_map


def test_only_rows_in_moved_slots_change_shard(spark, store):
    docs_df = documents(spark, [(doc_id, "x" * (doc_id % 50)) for doc_id in range(600)])
    before = {
        row.doc_id: row
        for row in assign_shards(docs_df, store, 3, n_slots=128).collect()
    }
    old_map = store.latest()
    after = assign_shards(docs_df, store, 4).collect()
    moved_slots = store.latest().moved_since(old_map)
    assert all(
        (row.shard != before[row.doc_id].shard) == (row.virtual_slot in moved_slots)
        for row in after
    )
    assert store.load(old_map.version) == old_map and store.versions() == list(
        range(old_map.version + 2)
    )
    with pytest.raises(FileExistsError):
        store.save(old_map)


def test_skewed_texts_and_ids_are_distributed_evenly(spark, store):
    rows = [(i, "copy") for i in range(1000)] + [
        (None, f"{i:04d}") for i in range(1000)
    ]
    counts = Counter(
        row.shard for row in assign_shards(documents(spark, rows), store, 8).collect()
    )
    assert max(counts.values()) <= 252


def test_handles_edge_cases_and_column_name_collisions(spark, store, tmp_path):
    docs_df = with_extra_columns(
        documents(spark, EDGE_CASE_DOCUMENTS), "record_hash SHARD position size count"
    )
    assigned_df = assign_shards(docs_df, store, 4)
    expected = [
        (doc_id, len((text or "").encode()) + 1, "extra", "extra")
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert count_rows(
        assigned_df.select("doc_id", "size", "record_hash", "count")
    ) == count_rows(expected)
    assert_contiguous_positions(assigned_df.select("shard", "position").collect())
    write_shards(assigned_df, str(tmp_path / "shards"))
    assert count_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(assigned_df.columns)
    ) == count_rows(assigned_df)


def test_empty_input_does_not_trigger_rebalance(spark, store):
    assert assign_shards(documents(spark, []), store, 8).collect() == []
    assert store.versions() == [0]
