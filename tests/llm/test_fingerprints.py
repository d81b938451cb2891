import re
from collections import Counter
from itertools import combinations
from statistics import mean

import pytest

from soilbreath.llm.fingerprints import OrderMinHash, as_hex
from tests.llm.made_up import (
    assert_colliding_columns_preserved,
    make_documents,
    edge_case_rows,
    physical_plan,
    with_colliding_columns,
    make_words,
)


def sketch_similarities(
    spark, sketch: OrderMinHash, pairs: list[tuple[list, list]]
) -> list[float]:
    rows = [
        (i, " ".join(left), " ".join(right)) for i, (left, right) in enumerate(pairs)
    ]
    df = spark.createDataFrame(rows, "i int, one string, other string")
    df = sketch.with_signature(sketch.with_signature(df, "one", "a"), "other", "b")
    return [
        row[1] for row in sorted(df.select("i", sketch.likeness("a", "b")).collect())
    ]


def ordered_pair_similarity(left: list[str], right: list[str]) -> float:
    """Return the fraction of all pairs of (word, occurrence) keys found in both texts in the same order."""

    def index_positions(words: list[str]) -> dict:
        counts, positions = Counter(), {}
        for position, word in enumerate(words):
            counts[word] += 1
            positions[word, counts[word]] = position
        return positions

    left_positions = index_positions(left)
    right_positions = index_positions(right)
    shared_positions = [
        right_positions[key] for key in left_positions if key in right_positions
    ]
    union_size = len(left_positions.keys() | right_positions.keys())
    return sum(a < b for a, b in combinations(shared_positions, 2)) / (
        union_size * (union_size - 1) / 2
    )


def test_collision_rate_matches_brute_force_probability(spark):
    edits = [
        lambda words: words[:150] + make_words(50, words[:3]),
        lambda words: words[100:] + words[:100],
        lambda words: words[::-1],
        lambda words: words * 2,
        lambda words: words[:60],
    ]
    pairs = [
        (make_words(200, seed), edit(make_words(200, seed)))
        for edit in edits
        for seed in range(8)
    ]
    similarities = sketch_similarities(spark, OrderMinHash(k=1, n_elements=256), pairs)
    for start in range(0, len(pairs), 8):
        expected = mean(
            ordered_pair_similarity(*pair) for pair in pairs[start : start + 8]
        )
        assert mean(x**2 for x in similarities[start : start + 8]) == pytest.approx(
            expected, abs=0.04
        )


def test_similarity_decreases_with_edit_size(spark):
    original = make_words(3000, "text")
    replacement = make_words(3000, "other")
    pairs = [
        (original, original[: 3000 - size] + replacement[:size])
        for size in (0, 100, 750, 1800, 3000)
    ]
    similarities = sketch_similarities(spark, OrderMinHash(), pairs)
    assert similarities == sorted(set(similarities), reverse=True)
    assert (similarities[0], similarities[-1]) == (1.0, 0.0)


def test_similarity_accounts_for_repeated_words(spark):
    [similarity] = sketch_similarities(
        spark, OrderMinHash(n_elements=256), [(["a"] * 20_000, ["a"] * 40_000)]
    )
    assert similarity == pytest.approx(0.5, abs=0.1)


def test_edge_case_rows(spark):
    docs = with_colliding_columns(
        make_documents(spark, edge_case_rows()), "words", "labels", "draws", "signature"
    )
    signatures_df = OrderMinHash().with_signature(docs)
    rows = signatures_df.select("text", as_hex("signature")).collect()
    assert len(rows) == len(edge_case_rows())
    assert all(re.fullmatch("[0-9a-f]{512}", signature) for _, signature in rows)
    pairs = {((text or "").strip(), signature) for text, signature in rows}
    assert len(pairs) == len(dict(pairs)) == len({signature for _, signature in pairs})
    assert_colliding_columns_preserved(signatures_df, "words", "labels", "draws")
    assert not re.search("Exchange|EvalPython|InArrow", physical_plan(signatures_df))


def test_empty_table_and_invalid_sketch_size(spark):
    assert OrderMinHash().with_signature(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at most"):
        OrderMinHash(n_elements=1000)
