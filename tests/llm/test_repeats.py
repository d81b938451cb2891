from collections import Counter
from itertools import groupby
from random import Random

import pytest

from soilbreath.llm.repeats import find_repeats, remove_repeats, with_kept_bytes
from tests.llm.made_up import (
    assert_colliding_columns_preserved,
    make_documents,
    sorted_tuples,
    edge_case_rows,
    make_text,
    with_colliding_columns,
    make_words,
)


def remove_repeats_brute_force(rows: list[tuple], min_bytes: int) -> list[tuple]:
    """Return the document ID, removed spans and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + min_bytes]
        for text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - min_bytes + 1):
            if counts[text[i : i + min_bytes]] > 1:
                repeat_mask[i : i + min_bytes] = b"\1" * min_bytes
        runs = [
            list(run)
            for is_repeat, run in groupby(range(len(text)), repeat_mask.__getitem__)
            if is_repeat
        ]
        kept_bytes = bytes(
            byte for byte, is_repeat in zip(text, repeat_mask) if not is_repeat
        )
        results.append((doc_id, [(run[0], run[-1] + 1) for run in runs], kept_bytes))
    return results


def make_overlapping_rows() -> list[tuple]:
    """Generate variable-length shared passages, near-duplicates, repetitive texts and a text split across rows."""
    rng = Random(0)
    shared_text = make_text(120, "common")
    rows = [
        (
            i,
            f"{make_text(9, i)}{shared_text[rng.randrange(40) : rng.randrange(700)]}{make_text(9, -i)}",
        )
        for i in range(1, 60)
    ]
    for i in range(60, 90):
        edited_words = make_words(200, "original")
        edited_words[rng.randrange(200)] = "é" * (i - 59)
        rows.append((i, " ".join(edited_words)))
    full_text = make_text(75, "split")
    rows += [(90, full_text[:230]), (91, full_text[230:]), (92, full_text)]
    rows += [
        (93, "q" * 400),
        (94, "r" * 401),
        (95, "ab " * 15_000),
        (96, make_text(99, "self") * 2),
    ]
    return rows + edge_case_rows()


@pytest.mark.parametrize(("min_bytes", "shard_bytes"), [(400, 3 << 20), (48, 900)])
def test_spans_match_brute_force(salting_spark, min_bytes, shard_bytes):
    repeats_df = find_repeats(
        make_documents(salting_spark, make_overlapping_rows()), min_bytes, shard_bytes
    )
    rows = with_kept_bytes(repeats_df).collect()
    results = [
        (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept)) for row in rows
    ]
    assert sorted_tuples(results) == sorted_tuples(
        remove_repeats_brute_force(make_overlapping_rows(), min_bytes)
    )


def test_removal_respects_utf8_boundaries_and_preserves_clean_rows(spark):
    # The span shared by the first two rows starts and ends inside multibyte UTF-8 characters.
    rows = [
        (1, "1\u00e90123456789\u00e8x"),
        (2, "2\u01690123456789\u00eay"),
        (3, "0123456789 "),
    ]
    docs = with_colliding_columns(
        make_documents(spark, [*rows, (4, None), (5, ""), (6, "é")]), "spans", "kept"
    )
    result_df = remove_repeats(docs, min_bytes=10).cache()
    assert result_df.columns == docs.columns
    texts = dict(result_df.select("doc_id", "text").collect())
    assert texts == {1: "1x", 2: "2y", 4: None, 5: "", 6: "é"}
    assert_colliding_columns_preserved(result_df, "spans", "kept")


def test_empty_table(spark):
    assert remove_repeats(make_documents(spark, [])).isEmpty()
