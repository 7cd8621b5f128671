"""Size-balanced sharding using a fixed number of virtual slots and a versioned slot map.

A record's slot depends only on its id and never changes. Spark sums the bytes in each slot, and a
small map assigns slots to shards. When the data or the shard count changes, the map is rebalanced
and stored as a new version, and only records in reassigned slots move to another shard.
"""

import dataclasses
import heapq
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaylake.functions.names import column
from assaylake.sources.filesystem import Location

VIRTUAL_SLOTS = 8_192
RECORD_OVERHEAD = 16


@dataclasses.dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards."""

    version: int
    shards: int
    shard_of_slot: list[int]

    def rebalanced(
        self, slot_bytes: Sequence[int], shards: int, tolerance: float
    ) -> "SlotMap":
        """Return the next version for these slot sizes and shard count, or `self` if unchanged.

        Unassigned slots go to the least loaded shard, largest first. Slots then move one at a time
        from heavily loaded shards to the least loaded, until loads differ by at most `tolerance`
        times the mean load or no move improves the balance.
        """
        slots_by_shard = [set() for _ in range(shards)]
        unassigned_slots = []
        for slot, shard in enumerate(self.shard_of_slot):
            (
                slots_by_shard[shard].add(slot)
                if 0 <= shard < shards
                else unassigned_slots.append(slot)
            )
        loads = [sum(slot_bytes[slot] for slot in slots) for slots in slots_by_shard]
        load_heap = sorted((load, shard) for shard, load in enumerate(loads))
        for slot in sorted(unassigned_slots, key=lambda slot: -slot_bytes[slot]):
            shard = load_heap[0][1] if slot_bytes[slot] else slot % shards
            slots_by_shard[shard].add(slot)
            loads[shard] += slot_bytes[slot]
            if slot_bytes[slot]:
                heapq.heapreplace(load_heap, (loads[shard], shard))
        while move := _find_best_move(
            slots_by_shard, loads, slot_bytes, tolerance * sum(loads) / shards
        ):
            slot, source, target = move
            slots_by_shard[source].remove(slot)
            slots_by_shard[target].add(slot)
            loads[source] -= slot_bytes[slot]
            loads[target] += slot_bytes[slot]
        assignments = sorted(
            (slot, shard)
            for shard, slots in enumerate(slots_by_shard)
            for slot in slots
        )
        new_map = SlotMap(self.version, shards, [shard for _, shard in assignments])
        return (
            self
            if new_map == self
            else dataclasses.replace(new_map, version=self.version + 1)
        )


class SlotMapStore:
    """Stores each slot map version as a small JSON file on any filesystem Spark can access."""

    def __init__(self, spark: SparkSession, path: str, slots: int = VIRTUAL_SLOTS):
        self._spark = spark
        self._path = path.rstrip("/")
        self._slots = slots

    def read(self, version: int | None = None) -> SlotMap:
        """Read the given version, or the latest by default.

        The latest version of an empty store is version 0, with all slots unassigned.
        """
        path = Location(self._spark, f"{self._path}/*.json").last_match()
        if version is not None:
            path = self._file(version)
        if path is None:
            return SlotMap(0, 0, [-1] * self._slots)
        return SlotMap(**json.loads(Location(self._spark, path).read_text()))

    def add(self, slot_map: SlotMap) -> None:
        """Publish a new version. Fails if another writer has already published it."""
        payload = json.dumps(dataclasses.asdict(slot_map))
        Location(self._spark, self._file(slot_map.version)).create(payload)

    def _file(self, version: int) -> str:
        return f"{self._path}/{version:08}.json"


def record_size(text: Column | str = "text") -> Column:
    """Return the UTF-8 byte length of `text` (0 for null) plus the per-record overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + RECORD_OVERHEAD


def assign_shards(
    records: DataFrame,
    store: SlotMapStore,
    shards: int,
    size: Column | None = None,
    tolerance: float = 0.01,
) -> DataFrame:
    """Rebalance the stored slot map for `records` and assign each record to a shard.

    Returns each row's `virtual_slot`, `shard`, `position` in that shard (contiguous from 0, ordered
    by slot and id), the `map_version`, and the input columns nested in `record`. `size` defaults to
    `record_size`. Duplicate rows get consecutive positions. Rows with a null `doc_id` are hashed by
    content. Only per-slot totals are collected to the driver, regardless of the record count.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    current_map = store.read()
    slots = len(current_map.shard_of_slot)
    content_hash = F.xxhash64(
        *(column(name) for name, dtype in records.dtypes if "map<" not in dtype)
    )
    id_hash = F.xxhash64(F.coalesce(F.col("doc_id").cast("bigint"), content_hash))
    records_with_slots = records.select(
        F.pmod(id_hash, F.lit(slots)).cast("int").alias("virtual_slot"),
        (record_size() if size is None else size).alias("size"),
        content_hash.alias("content"),
        F.struct("*").alias("record"),
    )
    slot_rows, slot_bytes = [0] * slots, [0] * slots
    slot_totals = records_with_slots.groupBy("virtual_slot").agg(
        F.count("*"), F.sum("size")
    )
    for slot, n_rows, n_bytes in slot_totals.collect():
        slot_rows[slot], slot_bytes[slot] = n_rows, n_bytes or 0
    slot_map = current_map.rebalanced(slot_bytes, shards, tolerance)
    if slot_map.version != current_map.version:
        store.add(slot_map)

    slot_offsets, shard_rows = [], [0] * shards
    for shard, n_rows in zip(slot_map.shard_of_slot, slot_rows):
        slot_offsets.append(shard_rows[shard])
        shard_rows[shard] += n_rows
    slot_window = Window.partitionBy("virtual_slot").orderBy("record.doc_id", "content")
    return records_with_slots.select(
        "virtual_slot",
        _lookup_by_slot(slot_map.shard_of_slot).cast("int").alias("shard"),
        (_lookup_by_slot(slot_offsets) + F.row_number().over(slot_window) - 1).alias(
            "position"
        ),
        F.lit(slot_map.version).alias("map_version"),
        "record",
    )


def write_shards(sharded_records: DataFrame, output_path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard.

    Rows are range-partitioned across tasks, so a large shard is written as several ordered files.
    """
    sorted_records = sharded_records.orderBy("shard", "position").select(
        "shard", "position", "record"
    )
    sorted_records.write.partitionBy("shard").parquet(output_path)


def _lookup_by_slot(values: Sequence[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")[
        F.col("virtual_slot")
    ]


def _find_best_move(
    slots_by_shard: list[set[int]],
    loads: list[int],
    slot_bytes: Sequence[int],
    max_imbalance: float,
) -> tuple[int, int, int] | None:
    """Return the (slot, source, target) move that best balances two shards, or None.

    The target is the least loaded shard, and the source is the most loaded with a suitable slot.
    """
    target, *sources = sorted(range(len(loads)), key=loads.__getitem__)
    for source in reversed(sources):
        imbalance = loads[source] - loads[target]
        candidates = [
            slot for slot in slots_by_shard[source] if 0 < slot_bytes[slot] < imbalance
        ]
        if candidates and imbalance > max_imbalance:
            best_slot = min(
                candidates,
                key=lambda slot: (abs(2 * slot_bytes[slot] - imbalance), slot),
            )
            return best_slot, source, target
    return None
