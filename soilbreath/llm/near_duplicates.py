"""Near-duplicate detection using SimHash and exact search with vantage-point trees.

Each text is read once and hashed to a 64-bit fingerprint. Fingerprints are deduplicated before the
search and partitioned into overlapping shards. Each shard returns a spanning forest of its
near-duplicate pairs, and a connected components pass merges those forests.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soilbreath.llm.arrays import iter_values
from soilbreath.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    stable_sample,
    restore_input_columns,
    utf8,
    prefix_input_columns,
)
from soilbreath.llm.vantage_trees import (
    find_components_within_radius,
    plan_shards,
    route_to_shards,
)
from soilbreath.scale.components import connected_components
from soilbreath.scale.salting import join_lookup
from soilbreath.scale.scratch import materialize
from soilbreath.scale.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARD_SIZE = 32_768
MAX_TREE_SAMPLE = 500_000
_SAMPLE_PER_SHARD = 64
_HASH_SEED = 42
# Traversing a large forest costs the same for few points as for many, so route batches together.
_BATCHES_PER_WALK, _SHARDS_PER_BATCH = 100, 32


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a signed 64-bit fingerprint of the bits set in over half of the shingle hashes.

    A-Z are lowercased, words are split on ASCII whitespace, and repeated shingles count each time.
    A text shorter than a shingle is treated as one shingle. A text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Cluster near duplicates and return only `doc_id`, `fingerprint` and `component_id` per row.

    Fingerprints are connected when their Hamming distance is at most `max_distance`, and
    `component_id` is the smallest id in the connected component. Null and empty texts have
    fingerprint 0 and are matched like any other. Rows with a null id are matched too; a component
    with only null ids has a null `component_id`. Duplicate rows each get the same result, and an
    empty input returns no rows.

    Shards hold about `shard_size` fingerprints. They are planned from a sample of at most
    `MAX_TREE_SAMPLE`, which affects their balance but never the result.
    """
    members = _with_representatives(docs, shingle_words, max_distance, shard_size)
    return members.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, the one with the smallest id."""
    members = _with_representatives(docs, shingle_words, max_distance, SHARD_SIZE)
    representatives = members.filter(F.col("leader") == _row_identity()).select(
        *DOCUMENT_KEY
    )
    retained = prefix_input_columns(docs, *document_key()).join(
        representatives, DOCUMENT_KEY, "left_semi"
    )
    dedup_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("content")
    retained = retained.withColumn("content", F.xxhash64(F.struct("*").cast("string")))
    return restore_input_columns(
        retained.withColumn("copy", F.row_number().over(dedup_window)).filter(
            "copy = 1"
        )
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return edges (`node`, `other`) that connect near-duplicate `fingerprint` values.

    The edges give the same connected components as the full set of pairs within `max_distance`.
    The fingerprints must be distinct. Each shard emits fewer edges than it has fingerprints.
    """
    fingerprints = fingerprints.select("fingerprint")
    sample_size = min(
        fingerprints.count() * _SAMPLE_PER_SHARD // shard_size, MAX_TREE_SAMPLE
    )
    sample = [
        row[0]
        for row in stable_sample(fingerprints, sample_size, "fingerprint").collect()
    ]
    forest = plan_shards(_as_uint64(sample), max_distance, _SAMPLE_PER_SHARD)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while arrays := [
            _as_uint64(batch[0]) for batch in islice(batches, _BATCHES_PER_WALK)
        ]:
            routed = route_to_shards(forest, np.concatenate(arrays))
            while by_shard := dict(islice(routed, _SHARDS_PER_BATCH)):
                shard_ids = np.repeat(
                    list(by_shard), [len(points) for points in by_shard.values()]
                )
                points = np.concatenate(list(by_shard.values())).view(np.int64)
                yield pa.record_batch({"shard": shard_ids, "fingerprint": points})

    def build_shard_edges(shard: pa.Table) -> pa.Table:
        points = np.sort(_as_uint64(shard["fingerprint"]))
        roots = find_components_within_radius(points, max_distance)
        edges = np.stack([points, roots])[:, points != roots].view(np.int64)
        return pa.table({"node": edges[0], "other": edges[1]})

    return (
        fingerprints.mapInArrow(assign_shards, "shard long, fingerprint long")
        .groupBy("shard")
        .applyInArrow(build_shard_edges, "node long, other long")
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each row's id, key, fingerprint and `leader` (its representative's `_row_identity`)."""

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_words) for text in iter_values(texts)], pa.int64()
        )

    members = materialize(
        docs.select(
            "doc_id", *document_key(), simhash_udf(utf8("text")).alias("fingerprint")
        )
    )
    distinct = materialize(
        members.groupBy("fingerprint").agg(
            F.min(_row_identity()).alias("first"), F.count("*").alias("copies")
        )
    )
    edges = materialize(
        link_fingerprints(distinct, max_distance, shard_size).distinct()
    )
    components = connected_components(edges.union(edges.select("other", "node")))
    duplicates = materialize(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("copies > 1 OR component IS NOT NULL")
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives = materialize(
        duplicates.groupBy("component").agg(F.min("first").alias("leader"))
    )
    representative_lookup = materialize(
        join_lookup(duplicates, representatives, ["component"], "first.key_id").select(
            "fingerprint", "leader"
        )
    )
    return join_lookup(
        members, representative_lookup, ["fingerprint"], "key_id", "left"
    ).withColumn("leader", F.coalesce("leader", _row_identity()))


def _row_identity() -> Column:
    return F.struct(*DOCUMENT_KEY, "doc_id")


def _as_uint64(values: list[int] | pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(values, np.int64).view(np.uint64)
