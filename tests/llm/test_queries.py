"""Test the built-in queries on sample tables against Python reference implementations and held-out labels."""

import html
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from soilbreath.llm import queries
from tests.llm.test_near_duplicates import brute_force_components, plain_simhash
from tests.llm.test_repeats import remove_repeats_brute_force

QUERIES = [
    queries.simhash_groups,
    queries.slot_shards,
    queries.quality_scores,
    queries.benchmark_leaks,
    queries.document_languages,
    queries.repeated_passages,
    queries.url_verdicts,
    queries.page_texts,
]


@pytest.fixture(scope="module")
def result_of(medium):
    with ThreadPoolExecutor(4) as pool:
        futures = {
            query: pool.submit(lambda q=query: q(medium.spark, medium.folder).collect())
            for query in QUERIES
        }
        yield lambda query: sorted(futures[query].result())


@pytest.fixture(scope="module")
def table(medium):
    def read_table(name: str, *columns: str) -> list[tuple]:
        rows = pq.read_table(
            f"{medium.folder}/{name}.parquet", columns=list(columns)
        ).to_pylist()
        return sorted(tuple(row.values()) for row in rows)

    return read_table


def test_simhash_groups(result_of, table):
    ids, texts = zip(*table("documents", "doc_id", "text"))
    fingerprints = list(map(plain_simhash, texts))
    canonical_ids = [
        ids[i] for i in brute_force_components(np.array(fingerprints, np.uint64), 4)
    ]
    expected = zip(
        ids, (f"{fingerprint:016x}" for fingerprint in fingerprints), canonical_ids
    )
    assert result_of(queries.simhash_groups) == list(expected)


def test_slot_shards(result_of, table):
    rows = result_of(queries.slot_shards)
    shard_bytes = Counter()
    for row, (doc_id, text) in zip(
        rows, table("documents", "doc_id", "text"), strict=True
    ):
        assert row[:4] == (
            doc_id,
            len(text.encode()) + 16,
            crc32(text.encode()),
            "bytes",
        )
        shard_bytes[row.shard] += row.size
    assert sorted(shard_bytes) == list(range(40))
    assert max(shard_bytes.values()) < 1.02 * min(shard_bytes.values())
    counts = Counter(row.shard for row in rows)
    assert {(r.shard, r.slot) for r in rows} == {
        (s, i) for s in counts for i in range(counts[s])
    }


def test_quality_scores(result_of, table):
    rows = result_of(queries.quality_scores)
    labels = dict(table("labels", "doc_id", "quality"))
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.97


def test_benchmark_leaks(result_of, table):
    items = table("benchmark", "item_id", "text")
    expected = [
        (doc_id, [item_id for item_id, item in items if item in text])
        for doc_id, text in table("documents", "doc_id", "text")
    ]
    assert [
        (row.doc_id, row.item_ids) for row in result_of(queries.benchmark_leaks)
    ] == expected


def test_document_languages(result_of, table):
    rows = result_of(queries.document_languages)
    labels = dict(table("documents", "doc_id", "lang"))
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )


def test_repeated_passages(result_of, table):
    docs = table("documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, spans, kept_bytes), (_, text) in zip(
            remove_repeats_brute_force(docs, 400), docs
        )
        for size in [len(text.encode())]
    ]
    assert result_of(queries.repeated_passages) == expected


def test_url_verdicts(result_of, table):
    rows = result_of(queries.url_verdicts)
    assert [(row.page_id,) for row in rows] == table("pages", "page_id")
    blocklist_pattern = re.compile("casino|bets|pills|ads-|spam|adult")
    assert all(
        (r.verdict == "block") == bool(blocklist_pattern.search(r.host))
        for r in rows
        if not r.rule
    )


def test_page_texts(result_of, table):
    for row, (_, page) in zip(
        result_of(queries.page_texts), table("pages", "page_id", "html")
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
        assert row.n_chars == len(row.text)
