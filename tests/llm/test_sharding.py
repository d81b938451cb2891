from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from soilbreath.llm import sharding
from soilbreath.llm.sharding import SlotLoads, SlotMap, SlotMapStore
from tests.llm.made_up import (
    assert_colliding_columns_preserved,
    make_documents,
    edge_case_rows,
    make_text,
    with_colliding_columns,
)


def make_random_loads(seed: int) -> SlotLoads:
    sizes = np.random.default_rng(seed).integers(1, 1000, 2048)
    return SlotLoads(sizes, np.ones_like(sizes))


def compute_load_imbalance(slot_map: SlotMap, loads: SlotLoads) -> float:
    shard_bytes = np.bincount(slot_map.shard_of_slot, loads.bytes, slot_map.n_shards)
    return np.ptp(shard_bytes) / shard_bytes.mean()


def shard(docs, n_shards):
    records = sharding.with_virtual_slots(docs)
    loads = sharding.measure_slots(records)
    slot_map = SlotMap.balanced(loads, n_shards)
    return sharding.assign_shards(
        sharding.number_within_shards(records, slot_map, loads), slot_map
    )


def test_shard_sizes_are_balanced_when_a_third_of_rows_are_duplicates(spark):
    rows = [
        (i, make_text(20, "copy") if i % 3 == 0 else make_text(i % 50, i))
        for i in range(1500)
    ]
    sharded_df = shard(make_documents(spark, rows), 10)
    shard_bytes = [
        total for _, total in sharded_df.groupBy("shard").sum("size").collect()
    ]
    assert len(shard_bytes) == 10
    assert max(shard_bytes) < 1.02 * min(shard_bytes)


def test_edge_case_rows_get_sizes_and_contiguous_positions(spark):
    sharded_df = shard(
        with_colliding_columns(
            make_documents(spark, edge_case_rows()), "size", "shard", "count"
        ),
        3,
    )
    positions_by_shard = defaultdict(list)
    for row in sharded_df.collect():
        assert row.size == len((row.text or "").encode()) + 16
        positions_by_shard[row.shard].append(row.position)
    assert sum(map(len, positions_by_shard.values())) == len(edge_case_rows())
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert_colliding_columns_preserved(sharded_df, "count")


def test_empty_table(spark):
    assert shard(make_documents(spark, []), 4).isEmpty()


@pytest.mark.parametrize("n_shards", [19, 20, 21])
def test_rebalancing_data_movement_is_near_minimal(n_shards):
    loads = make_random_loads(0)
    old_map = SlotMap.balanced(loads, 20)
    new_map = old_map.rebalanced(loads, n_shards)
    moved_bytes = loads.bytes[
        np.not_equal(old_map.shard_of_slot, new_map.shard_of_slot)
    ].sum()
    assert new_map.version == old_map.version + 1
    assert compute_load_imbalance(new_map, loads) < 0.011
    assert moved_bytes / loads.bytes.sum() <= 1.1 * abs(n_shards - 20) / 20


def test_rebalancing_adapts_to_new_loads():
    old_map = SlotMap.balanced(make_random_loads(0), 20)
    loads = make_random_loads(1)
    assert compute_load_imbalance(old_map, loads) > 0.1
    assert compute_load_imbalance(old_map.rebalanced(loads, 20), loads) < 0.011


def test_store_retains_all_versions_and_rejects_overwrites(spark, tmp_path):
    store = SlotMapStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.load()
    map_v1 = SlotMap.balanced(make_random_loads(0), 4)
    map_v2 = map_v1.rebalanced(make_random_loads(0), 5)
    store.save(map_v1)
    store.save(map_v2)
    assert (store.load(1), store.load()) == (map_v1, map_v2)
    with pytest.raises(AnalysisException):
        store.save(map_v1.rebalanced(make_random_loads(0), 6))


def test_written_shards_and_moves_match_slot_maps(spark, tmp_path):
    records = sharding.with_virtual_slots(
        make_documents(spark, [(i, make_text(9, i)) for i in range(300)])
    )
    loads = sharding.measure_slots(records)
    old_map = SlotMap.balanced(loads, 3)
    sharding.write_shards(records, old_map, str(tmp_path / "shards"))
    shard_by_doc_id = dict(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "shard").collect()
    )
    moves = sharding.records_to_move(
        records, old_map, old_map.rebalanced(loads, 4)
    ).collect()
    assert len(shard_by_doc_id) == 300
    assert 0 < len(moves) < 100
    assert all(
        (move.from_shard, move.to_shard) == (shard_by_doc_id[move.doc_id], 3)
        for move in moves
    )
