"""Sharding by fixed virtual slots.

Each record is permanently hashed to one of thousands of slots. A small versioned map assigns slots to shards.
Rebalancing updates that map based on each slot's size in bytes, so only records in reassigned slots change shards.
"""

import json
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripstar.files import Folder
from tripstar.llm.jobs import unique_column_name, text_or_empty
from tripstar.runtime import create_small_df

DEFAULT_SLOTS = 4096
# The slot count is capped because the map and per-slot totals are held in memory and broadcast.
MAX_SLOTS = 1 << 20

_ASSIGNMENT_SCHEMA = (
    StructType()
    .add("virtual_slot", "integer")
    .add("shard", "integer")
    .add("position", "long")
)


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map. ``shards[slot]`` is the shard a slot is assigned to."""

    version: int
    n_shards: int
    shards: tuple[int, ...]

    def __post_init__(self) -> None:
        _validate_counts(self.n_shards, len(self.shards))

    @classmethod
    def first(cls, n_shards: int, n_slots: int = DEFAULT_SLOTS) -> "SlotMap":
        """Create version 0, assigning slots to shards round-robin."""
        _validate_counts(n_shards, n_slots)
        return cls(0, n_shards, tuple(slot % n_shards for slot in range(n_slots)))

    def rebalanced(
        self, slot_bytes: Sequence[int], n_shards: int, tolerance: float = 0.001
    ) -> "SlotMap":
        """Return a rebalanced map as the next version, or this map if nothing changes.

        Slots from removed shards go to the least-loaded shard, largest first. Slots then move from overloaded shards to
        the least-loaded one until the gap is at most ``tolerance`` times the mean load or no move would reduce it.
        """
        _validate_counts(n_shards, len(self.shards))
        shard_slots: list[list[tuple[int, int]]] = [[] for _ in range(n_shards)]
        loads = [0] * n_shards

        def assign_slot(shard: int, size: int, slot: int) -> None:
            insort(shard_slots[shard], (size, slot))
            loads[shard] += size

        orphaned_slots = []
        for slot, (shard, size) in enumerate(zip(self.shards, slot_bytes, strict=True)):
            if shard < n_shards:
                assign_slot(shard, size, slot)
            else:
                orphaned_slots.append((size, slot))
        for size, slot in sorted(orphaned_slots, reverse=True):
            assign_slot(
                loads.index(min(loads)) if size else slot % n_shards, size, slot
            )

        while move := _find_rebalance_move(
            shard_slots, loads, tolerance * sum(loads) / n_shards
        ):
            source, index, target = move
            size, slot = shard_slots[source].pop(index)
            loads[source] -= size
            assign_slot(target, size, slot)

        slot_to_shard = {
            slot: shard for shard, slots in enumerate(shard_slots) for _, slot in slots
        }
        shards = tuple(slot_to_shard[slot] for slot in range(len(self.shards)))
        unchanged = (n_shards, shards) == (self.n_shards, self.shards)
        return self if unchanged else SlotMap(self.version + 1, n_shards, shards)

    def moved_since(self, earlier: "SlotMap") -> list[int]:
        """Return the slots reassigned since an earlier version, whose records must be moved."""
        return [
            slot
            for slot, (old, new) in enumerate(
                zip(earlier.shards, self.shards, strict=True)
            )
            if old != new
        ]


def _validate_counts(n_shards: int, n_slots: int) -> None:
    if not 1 <= n_shards <= n_slots <= MAX_SLOTS:
        raise ValueError(
            f"need 1 <= shards <= slots <= {MAX_SLOTS}, not {n_shards} shards and {n_slots} slots"
        )


def _find_rebalance_move(
    shard_slots: list[list[tuple[int, int]]], loads: list[int], max_gap: float
) -> tuple[int, int, int] | None:
    """Return the next move as (source shard, slot index, target shard), or None if there is none.

    The target is the least-loaded shard, and the source is the most-loaded shard with a slot that would reduce the gap
    between them. The slot whose size is closest to half that gap is chosen.
    """
    target = loads.index(min(loads))
    for shard in sorted(range(len(loads)), key=loads.__getitem__, reverse=True):
        gap, slots = loads[shard] - loads[target], shard_slots[shard]
        if gap <= max_gap:
            break
        middle = bisect_left(slots, (gap / 2,))
        candidates = [
            index
            for index in (middle - 1, middle)
            if 0 <= index < len(slots) and 0 < slots[index][0] < gap
        ]
        if candidates:
            return (
                shard,
                min(candidates, key=lambda index: abs(2 * slots[index][0] - gap)),
                target,
            )
    return None


class SlotMapStore:
    """Stores slot maps as one JSON file per version. Versions are immutable; saving one twice is an error."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def versions(self) -> list[int]:
        return [int(name.removesuffix(".json")) for name in self._folder.data_files()]

    def load(self, version: int) -> SlotMap:
        fields = json.loads(self._folder.first_line(f"{version:08d}.json"))
        return SlotMap(fields["version"], fields["n_shards"], tuple(fields["shards"]))

    def latest(self) -> SlotMap | None:
        versions = self.versions()
        return self.load(versions[-1]) if versions else None

    def save(self, slot_map: SlotMap) -> SlotMap:
        self._folder.publish(
            f"{slot_map.version:08d}.json", json.dumps(asdict(slot_map)).encode()
        )
        return slot_map


def record_size(text_col: str = "text") -> Column:
    """Return the text's length in UTF-8 bytes, plus one for its separator."""
    return F.octet_length(text_or_empty(text_col)).cast("long") + 1


def assign_shards(
    documents: DataFrame,
    store: SlotMapStore,
    n_shards: int,
    n_slots: int = DEFAULT_SLOTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Rebalance the stored slot map by document bytes, save it if it changed, and assign each row to a shard.

    Adds ``size``, ``virtual_slot``, ``shard`` and ``position``, the zero-based row number within a shard, ordered by
    slot and id. ``n_slots`` applies only to a new store. Id and text are hashed together, so duplicate texts and null
    or duplicate ids are distributed like any other rows. Rows with the same id and text share a slot and get
    consecutive positions. Null or empty text has size 1, and a text larger than the target shard size leaves its shard
    oversized. Empty input returns no rows and moves no slots. ``documents`` is read twice and must be deterministic.
    """
    slot_map = store.latest() or store.save(SlotMap.first(n_shards, n_slots))
    n_slots = len(slot_map.shards)
    hash_col = unique_column_name(documents, "record_hash")
    slotted_df = documents.withColumn(
        hash_col, F.xxhash64(id_col, text_or_empty(text_col))
    ).withColumns(
        {
            "size": record_size(text_col),
            "virtual_slot": F.pmod(hash_col, F.lit(n_slots)).cast("int"),
        }
    )

    slot_bytes = [0] * n_slots
    slot_row_counts = [0] * n_slots
    for slot, size, n_rows in (
        slotted_df.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()
    ):
        slot_bytes[slot], slot_row_counts[slot] = size, n_rows
    balanced_map = slot_map.rebalanced(slot_bytes, n_shards)
    if balanced_map is not slot_map:
        store.save(balanced_map)

    assignments, shard_offsets = [], [0] * n_shards
    for slot, shard in enumerate(balanced_map.shards):
        assignments.append((slot, shard, shard_offsets[shard]))
        shard_offsets[shard] += slot_row_counts[slot]
    position_in_slot = (
        F.row_number().over(
            Window.partitionBy("virtual_slot").orderBy(id_col, hash_col)
        )
        - 1
    )
    return (
        slotted_df.drop("shard", "position")
        .join(
            F.broadcast(
                create_small_df(documents.sparkSession, assignments, _ASSIGNMENT_SCHEMA)
            ),
            "virtual_slot",
        )
        .withColumn("position", F.col("position") + position_in_slot)
        .drop(hash_col)
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new folder as Parquet, partitioned by shard and sorted by position."""
    sort_cols = ("shard", "position")
    df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    ).write.partitionBy("shard").parquet(path)
