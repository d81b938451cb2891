from os.path import commonprefix
from random import Random

import numpy as np
import pytest

from soilbreath.llm.induced_sorting import sort_suffixes
from soilbreath.llm.spilling import BucketQueue, PagedArray, SpillStore
from tests.llm.made_up import make_text


def make_paged_array(text: bytes, store: SpillStore) -> PagedArray:
    return PagedArray(store, [np.frombuffer(text, np.uint8)])


def assert_matches_brute_force_sort(
    text: bytes, max_lcp: int, store: SpillStore
) -> None:
    chunks = list(sort_suffixes(make_paged_array(text, store), max_lcp, store))
    suffix_array = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    lcp_array = [
        len(commonprefix([text[a : a + max_lcp], text[b : b + max_lcp]]))
        for a, b in zip([len(text), *suffix_array], suffix_array)
    ]
    assert [start for chunk in chunks for start in chunk.positions] == suffix_array
    assert [length for chunk in chunks for length in chunk.common] == lcp_array


@pytest.mark.parametrize(
    "text",
    [
        b"",
        b"a",
        b"mississippi",
        b"a" * 500,
        b"ab" * 200,
        b"b" + b"a" * 300 + b"b",
        b"\0\xff\0",
    ],
)
@pytest.mark.parametrize("block", [8, 4096])
def test_edge_case_texts(tmp_path, text, block):
    with SpillStore(str(tmp_path), block=block) as store:
        assert_matches_brute_force_sort(text, 100, store)


@pytest.mark.parametrize("seed", range(40))
def test_random_texts_with_repeats(tmp_path, seed):
    rng = Random(seed)
    alphabet = rng.choice([b"ab", b"abcd", bytes(range(256))])
    substrings = [bytes(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(6)]
    text = b"".join(rng.choices([*substrings, alphabet[:1] * 9], k=20))
    with SpillStore(
        str(tmp_path), rng.choice([4000, 10**8]), rng.choice([16, 512])
    ) as store:
        assert_matches_brute_force_sort(text, rng.choice([1, 7, 255, 1000]), store)


def test_sort_spills_to_disk_when_memory_budget_is_exceeded(tmp_path):
    text = (make_text(15_000, 0) * 2).encode()
    with SpillStore(str(tmp_path), memory_bytes=20_000, block=2048) as store:
        previous_prefix, count = b"\xff", 0
        for chunk in sort_suffixes(make_paged_array(text, store), 20, store):
            assert len(chunk.positions) < 4 * store.block
            for start in chunk.positions.tolist():
                assert text[start : start + 50] <= previous_prefix
                previous_prefix, count = text[start : start + 50], count + 1
        assert count == len(text)
        assert store.spilled_bytes > 50 * len(text)
    assert not list(tmp_path.iterdir())


def test_queue_preserves_fifo_order_when_spilled(tmp_path):
    with SpillStore(str(tmp_path), memory_bytes=0) as store:
        queue = BucketQueue(store, np.array([0, 5, 6]))
        queue.push(np.array([[1, 10], [5, 11], [9, 12]]))
        queue.push(np.array([[5, 13]]))
        assert [chunk.tolist() for chunk in queue.drain(1)] == [[[5, 11], [5, 13]]]
        assert (queue.holds(0), queue.holds(1)) == (True, False)
