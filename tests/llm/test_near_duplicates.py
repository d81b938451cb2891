import re

import numpy as np
import pytest
import xxhash

from soilbreath.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    simhash,
)
from soilbreath.llm.vantage_trees import (
    find_components_within_radius,
    plan_shards,
    route_to_shards,
)
from tests.llm.made_up import (
    assert_colliding_columns_preserved,
    make_documents,
    sorted_tuples,
    edge_case_rows,
    make_text,
    with_colliding_columns,
    make_words,
)


def plain_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(points: np.ndarray, radius: int) -> np.ndarray:
    adjacency = np.bitwise_count(points[:, None] ^ points) <= radius
    labels = np.arange(len(points))
    while (
        (min_labels := np.where(adjacency, labels, len(points)).min(axis=1)) < labels
    ).any():
        labels = min_labels
    return labels


def clustered_points(n_centres: int, cluster_size: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    points = np.repeat(
        rng.integers(2**64, size=n_centres, dtype=np.uint64), cluster_size
    )
    for _ in range(4):
        flip_masks = np.uint64(1) << rng.integers(64, size=len(points), dtype=np.uint64)
        points ^= flip_masks * (rng.random(len(points)) < 0.6)
    return np.unique(points)


def make_near_duplicate_rows() -> list[tuple]:
    words, rows = make_words(300, "drift"), []
    for step in range(40):
        words[step * 7] = f"edit{step}"
        rows.append((100 - step, " ".join(words)))
    return rows


@pytest.mark.parametrize(
    "text",
    [
        "",
        "one",
        "A b\tC",
        "a b c d e",
        "ÀB ç\u00a0d e\x0bf g\x1ch",
        "x " * 9,
        make_text(500, 1),
    ],
)
def test_simhash_matches_reference_implementation(text):
    assert simhash(text.encode()) % 2**64 == plain_simhash(text)


@pytest.mark.parametrize("radius", [0, 1, 4, 7])
def test_every_pair_within_radius_shares_a_shard(radius):
    points = clustered_points(300, 8)
    colocated = np.zeros((len(points), len(points)), bool)
    shards = list(
        route_to_shards(plan_shards(points[::4], radius, leaf_size=40), points)
    )
    for _, members in shards:
        indices = np.searchsorted(points, members)
        colocated[np.ix_(indices, indices)] = True
    assert colocated[np.bitwise_count(points[:, None] ^ points) <= radius].all()
    assert max(len(members) for _, members in shards) < len(points) / 5


@pytest.mark.parametrize(("n_centres", "n_each"), [(600, 4), (1, 3000)])
def test_connected_components_in_shard_match_brute_force(n_centres, n_each):
    points = clustered_points(n_centres, n_each)
    assert (
        find_components_within_radius(points, 4)
        == points[brute_force_components(points, 4)]
    ).all()


def test_dense_cluster_is_split_across_shards():
    points = clustered_points(1, 60_000)
    shards = route_to_shards(plan_shards(points[::20], 4, leaf_size=100), points)
    assert max(len(members) for _, members in shards) < len(points) / 2


def test_groups_match_brute_force(salting_spark):
    rows = (
        edge_case_rows()
        + make_near_duplicate_rows()
        + [(i, make_text(30, i % 150)) for i in range(200, 400)]
    )
    fingerprints = np.array([plain_simhash(text) for _, text in rows], np.uint64)
    labels = brute_force_components(fingerprints, 4)
    ids = [doc_id for doc_id, _ in rows]
    id_label_pairs = sorted(
        (doc_id, label) for doc_id, label in zip(ids, labels) if doc_id is not None
    )
    min_id_by_label = {label: doc_id for doc_id, label in reversed(id_label_pairs)}
    expected = zip(
        ids, fingerprints.view(np.int64).tolist(), map(min_id_by_label.get, labels)
    )
    groups_df = find_near_duplicates(make_documents(salting_spark, rows), shard_size=64)
    assert sorted_tuples(groups_df.collect()) == sorted_tuples(expected)
    assert len(set(labels)) < len(set(fingerprints))


def test_deduplication_keeps_one_row_per_group(spark):
    docs = with_colliding_columns(
        make_documents(spark, edge_case_rows()),
        "copy",
        "content",
        "leader",
        "fingerprint",
    )
    deduplicated_df = drop_near_duplicates(docs).cache()
    assert deduplicated_df.columns == docs.columns
    assert sorted_tuples(deduplicated_df.select("doc_id").collect()) == sorted_tuples(
        (doc_id,)
        for doc_id in (900, 903, 904, 905, 906, 906, None, -(2**63), 2**63 - 2)
    )
    assert_colliding_columns_preserved(
        deduplicated_df, "copy", "content", "leader", "fingerprint"
    )


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()
