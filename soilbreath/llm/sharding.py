"""Hash sharding with a fixed number of virtual slots.

Each record is permanently hashed to one of thousands of virtual slots, and a small versioned map
assigns slots to shards. Rebalancing updates that map, so only records in reassigned slots have to
move.
"""

import heapq
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soilbreath.llm.frames import long_array, utf8
from soilbreath.sources.filesystem import create_marker, list_names

N_VIRTUAL_SLOTS = 8192
RECORD_HEADER_BYTES = 16


@dataclass(frozen=True)
class SlotLoads:
    """Byte and row counts for each virtual slot."""

    bytes: np.ndarray
    rows: np.ndarray


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards."""

    version: int
    n_shards: int
    shard_of_slot: tuple[int, ...]

    @classmethod
    def balanced(cls, loads: SlotLoads, n_shards: int) -> "SlotMap":
        """Create an initial map with shards of roughly equal size in bytes."""
        return cls(0, 0, (-1,) * len(loads.bytes)).rebalanced(loads, n_shards)

    def rebalanced(
        self, loads: SlotLoads, n_shards: int, tolerance: float = 0.01
    ) -> "SlotMap":
        """Return the next version of the map, rebalanced for new loads or a new shard count.

        Slots are reassigned only if their shard was removed, or the largest and smallest shards
        differ by more than `tolerance` times the mean shard size.
        """
        if n_shards < 1 or len(loads.bytes) != len(self.shard_of_slot):
            raise ValueError("a map needs at least one shard, and its slots are fixed")
        assignments = np.array(self.shard_of_slot)
        assignments[assignments >= n_shards] = -1
        _place_unassigned_slots(assignments, loads.bytes, n_shards)
        _rebalance_shards(assignments, loads.bytes, n_shards, tolerance)
        return SlotMap(self.version + 1, n_shards, tuple(assignments.tolist()))


class SlotMapStore:
    """Stores all versions of a slot map in a directory. Saved versions are immutable."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark, self._folder = spark, base_dir

    def versions(self) -> list[int]:
        """List the committed versions, oldest first."""
        names = list_names(self._spark, f"{self._folder}/saved")
        return sorted(int(name) for name in names if name.isdigit())

    def save(self, slot_map: SlotMap) -> None:
        """Save a new version. Fails if another writer has already used its version number."""
        self._spark.range(1, numPartitions=1).select(
            F.lit(slot_map.n_shards).alias("n_shards"),
            F.posexplode(long_array(slot_map.shard_of_slot)).alias(
                "virtual_slot", "shard"
            ),
        ).write.parquet(f"{self._folder}/version={slot_map.version}")
        create_marker(self._spark, f"{self._folder}/saved/{slot_map.version}")

    def load(self, version: int | None = None) -> SlotMap:
        """Load the given version, defaulting to the latest."""
        committed_versions = self.versions()
        version = max(committed_versions, default=None) if version is None else version
        if version not in committed_versions:
            raise FileNotFoundError(f"no such slot map in {self._folder}")
        df = self._spark.read.parquet(f"{self._folder}/version={version}")
        rows = sorted(df.select("virtual_slot", "shard", "n_shards").collect())
        return SlotMap(version, rows[0].n_shards, tuple(row.shard for row in rows))


def with_virtual_slots(docs: DataFrame, n_slots: int = N_VIRTUAL_SLOTS) -> DataFrame:
    """Add each record's `size` in bytes, including the header, and its `virtual_slot`.

    The slot is a hash of `doc_id` only, so duplicate texts are spread across slots and editing a
    text never moves its record. Duplicate rows share a slot. Rows with a null id are hashed by
    their text instead. A null text counts as zero bytes.
    """
    record_hash = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    return docs.withColumns(
        {
            "size": F.length(utf8("text")).cast("long") + RECORD_HEADER_BYTES,
            "virtual_slot": F.pmod(record_hash, F.lit(n_slots)).cast("int"),
        }
    )


def measure_slots(records: DataFrame, n_slots: int = N_VIRTUAL_SLOTS) -> SlotLoads:
    """Aggregate the output of `with_virtual_slots` by slot, collecting at most `n_slots` rows."""
    loads = SlotLoads(np.zeros(n_slots, np.int64), np.zeros(n_slots, np.int64))
    totals = records.groupBy("virtual_slot").agg(F.sum("size"), F.count("*"))
    for slot, size, count in totals.collect():
        loads.bytes[slot], loads.rows[slot] = size, count
    return loads


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add each record's `shard` and the `map_version` used to assign it, without a shuffle."""
    return records.withColumns(
        {"shard": _lookup_shard(slot_map), "map_version": F.lit(slot_map.version)}
    )


def number_within_shards(
    records: DataFrame, slot_map: SlotMap, loads: SlotLoads
) -> DataFrame:
    """Add each record's contiguous, zero-based `position` within its shard.

    `loads` must be measured from the same records. A shard is the concatenation of its virtual
    slots, so rows are sorted per slot, which avoids sorting a whole shard.
    """
    assignments = np.array(slot_map.shard_of_slot)
    slot_offsets = np.zeros(len(assignments), np.int64)
    for shard in range(slot_map.n_shards):
        row_counts = loads.rows[assignments == shard]
        slot_offsets[assignments == shard] = np.cumsum(row_counts) - row_counts
    slot_row_number = F.row_number().over(
        Window.partitionBy("virtual_slot").orderBy("doc_id", "size")
    )
    return records.withColumn(
        "position",
        long_array(slot_offsets)[F.col("virtual_slot")] + slot_row_number - 1,
    )


def records_to_move(
    records: DataFrame, old_map: SlotMap, new_map: SlotMap
) -> DataFrame:
    """Return records whose shard differs between two maps, with `from_shard` and `to_shard`."""
    moves = records.withColumns(
        {"from_shard": _lookup_shard(old_map), "to_shard": _lookup_shard(new_map)}
    )
    return moves.filter("from_shard <> to_shard")


def write_shards(records: DataFrame, slot_map: SlotMap, output_dir: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Multiple tasks may write to one shard."""
    sharded = assign_shards(records, slot_map).repartitionByRange(
        "shard", "virtual_slot"
    )
    sharded.write.partitionBy("shard").parquet(output_dir)


def _lookup_shard(slot_map: SlotMap) -> Column:
    return long_array(slot_map.shard_of_slot)[F.col("virtual_slot")].cast("int")


def _shard_bytes(
    assignments: np.ndarray, slot_sizes: np.ndarray, n_shards: int
) -> np.ndarray:
    return np.bincount(
        assignments[assignments >= 0], slot_sizes[assignments >= 0], n_shards
    )


def _place_unassigned_slots(
    assignments: np.ndarray, slot_sizes: np.ndarray, n_shards: int
) -> None:
    """Greedily place each unassigned slot on the least loaded shard, largest slots first."""
    shard_heap = sorted(
        zip(_shard_bytes(assignments, slot_sizes, n_shards), range(n_shards))
    )
    unassigned = np.flatnonzero(assignments < 0)
    for slot in unassigned[np.argsort(-slot_sizes[unassigned], kind="stable")]:
        shard_size, shard = shard_heap[0]
        # Assign empty slots round-robin so that future records are also evenly distributed.
        assignments[slot] = shard if slot_sizes[slot] else slot % n_shards
        heapq.heapreplace(shard_heap, (shard_size + slot_sizes[slot], shard))


def _rebalance_shards(
    assignments: np.ndarray, slot_sizes: np.ndarray, n_shards: int, tolerance: float
) -> None:
    """Move slots one at a time to the smallest shard, from the largest with a movable slot."""
    shard_sizes = _shard_bytes(assignments, slot_sizes, n_shards)
    while True:
        target_shard = shard_sizes.argmin()
        gaps = shard_sizes[assignments] - shard_sizes[target_shard]
        movable = np.flatnonzero(
            (gaps > tolerance * shard_sizes.mean())
            & (slot_sizes > 0)
            & (slot_sizes < gaps)
        )
        if not len(movable):
            return
        movable = movable[gaps[movable] == gaps[movable].max()]
        slot = movable[np.abs(2 * slot_sizes[movable] - gaps[movable]).argmin()]
        shard_sizes[assignments[slot]] -= slot_sizes[slot]
        shard_sizes[target_shard] += slot_sizes[slot]
        assignments[slot] = target_shard
