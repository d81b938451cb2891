import re
from collections import Counter

import numpy as np

from soilbreath.llm import decontamination
from soilbreath.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_leaks,
    join_within_radius,
)
from tests.llm.made_up import (
    assert_colliding_columns_preserved,
    make_documents,
    sorted_tuples,
    edge_case_rows,
    make_text,
    with_colliding_columns,
)

BENCHMARK_ITEMS = [(i, make_text(14 + 9 * i, f"item {i}")) for i in range(10)] + [
    (10, "la di " * 15 + "da")
]
EDGE_CASE_ITEMS = [(20, None), (21, ""), (22, "too short"), BENCHMARK_ITEMS[0]]


def make_benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def shingles(text: str | None) -> list[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def max_window_similarity(
    doc_shingles: list[tuple], item_shingles: list[tuple]
) -> float:
    item_counts = Counter(item_shingles)
    size = len(item_shingles)
    if item_counts.keys().isdisjoint(doc_shingles):
        return 0.0
    windows = (
        Counter(doc_shingles[i : i + size])
        for i in range(max(1, len(doc_shingles) - size + 1))
    )
    return max(
        (window & item_counts).total() / (window | item_counts).total()
        for window in windows
    )


def make_contaminated_rows() -> list[tuple]:
    rows = []
    for item_id, text in BENCHMARK_ITEMS:
        words = text.split()
        variants = [
            text,
            ",\n".join(words).upper(),
            " ".join(words[:-2]),
            " ".join(words[: len(words) // 2]),
            " ".join([*words[:8], "changed", *words[9:]]),
        ]
        embedded = [
            f"{make_text(30, (item_id, v))} {v} {make_text(30, (v, item_id))}"
            for v in variants
        ]
        rows += enumerate([*variants, *embedded], 20 * item_id)
    return [
        *rows,
        (500, f"{BENCHMARK_ITEMS[1][1]} and {BENCHMARK_ITEMS[2][1]}"),
        (501, "la di " * 4),
        *edge_case_rows(),
    ]


def test_leaks_match_brute_force_window_search(salting_spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_ENTRIES", 0)
    rows = [
        *make_contaminated_rows(),
        (None, BENCHMARK_ITEMS[3][1]),
        (502, f"{make_text(30_000, 1)} {BENCHMARK_ITEMS[4][1]}"),
    ]
    expected = []
    for doc_id, text in rows:
        doc_shingles = shingles(text)
        scores = {
            i: max_window_similarity(doc_shingles, shingles(item))
            for i, item in BENCHMARK_ITEMS
        }
        leaked = {i: score for i, score in scores.items() if score >= 0.8}
        expected.append(
            (doc_id, bool(leaked), sorted(leaked), max(leaked.values(), default=0.0))
        )
    leaks_df = find_leaks(
        make_documents(salting_spark, rows),
        make_benchmark(salting_spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS),
    )
    assert sorted_tuples(leaks_df.drop("text").collect()) == sorted_tuples(expected)
    assert any(0 < similarity < 1 for *_, similarity in expected)


def test_join_returns_exactly_the_pairs_within_hamming_radius(spark):
    rng = np.random.default_rng(0)
    bits = rng.random(64) < 0.5
    points = (
        np.packbits(bits ^ (rng.random((120, 64)) < 0.17), axis=1)
        .view(np.int64)
        .ravel()
    )
    df = spark.createDataFrame(
        [(1, p) for p in points.tolist()], "size int, fingerprint long"
    )
    joined_df = join_within_radius(
        df, df.toDF("size", "item_fingerprint"), 17, MatchConfig().n_blocks
    )
    pairs = [(a, b) for a in points.tolist() for b in points.tolist()]
    expected = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= 17]
    assert sorted_tuples(joined_df.drop("size").collect()) == sorted_tuples(expected)
    assert len(pairs) / 4 < len(expected) < len(pairs) * 3 / 4


def test_drops_only_contaminated_rows(spark):
    rows = [*edge_case_rows(), (906, BENCHMARK_ITEMS[0][1])]
    docs = with_colliding_columns(
        make_documents(spark, rows), "words", "size", "similarity"
    )
    clean_df = drop_contaminated(docs, make_benchmark(spark, BENCHMARK_ITEMS)).cache()
    assert clean_df.columns == docs.columns
    assert sorted_tuples(clean_df.select("doc_id", "text").collect()) == sorted_tuples(
        edge_case_rows()
    )
    assert_colliding_columns_preserved(clean_df, "words", "size", "similarity")


def test_empty_tables(spark):
    assert find_leaks(
        make_documents(spark, []), make_benchmark(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    assert (
        not find_leaks(
            make_documents(spark, BENCHMARK_ITEMS[:1]), make_benchmark(spark, [])
        )
        .first()
        .contaminated
    )
