"""Build suffix and longest common prefix (LCP) arrays by external-memory induced sorting.

This follows SA-IS (Nong, Zhang and Chan, 2009), in the priority queue variant of Bingmann, Fischer
and Osipov (2013). An LMS (leftmost S-type) position is the start of a local minimum in the text.
Once the LMS suffixes are sorted, one ascending and one descending pass induce the order of all
other suffixes: each suffix popped from the queue pushes the one starting a position earlier. The
LMS suffixes are sorted using the same passes and a recursion on the names of the LMS substrings.

Each queued tuple stores a lower bound on its LCP with the previous tuple, so text comparisons
resume from that offset. Tuples are processed in batches to keep the work vectorized in NumPy.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np

from soilbreath.llm.arrays import run_start_mask
from soilbreath.llm.spilling import (
    BucketQueue,
    PagedArray,
    SpillStore,
    sort_by_position,
)
from soilbreath.scale.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Tuple field indices. Ties on the first symbol are broken by the rank of the rest of the suffix.
_SYMBOL, _REMAINDER, _POSITION, _COMMON = range(4)
_MIN_BUCKETS = 32
_MIN_BUCKET_SIZE = 16_384
_SAMPLE_PER_BUCKET = 32
_RUN_BUDGET = 4096


class Suffixes(NamedTuple):
    """A batch of sorted suffixes. `common` holds each suffix's LCP with the previous one."""

    positions: np.ndarray
    common: np.ndarray
    ranks: np.ndarray
    induced: np.ndarray


def sort_suffixes(
    text: PagedArray, max_lcp: int, store: SpillStore
) -> Iterator[Suffixes]:
    """Return all suffixes in descending order, with LCP values exact up to `max_lcp`."""
    if not len(text):
        return iter(())
    edges = _bucket_edges(text, store.block)
    lms = PagedArray(store, _find_lms_positions(text))
    seeds = (
        Suffixes(batch, *np.zeros((3, len(batch)), np.int64)) for batch in lms.blocks()
    )
    if len(lms) > 1:
        names = _name_lms_substrings(text, _induce(text, edges, seeds, 0, store), store)
        # Each name represents at least two symbols, so the LCP limit can be halved.
        reduced = sort_suffixes(names, (max_lcp + 1) // 2, store)
        seeds = (_to_lms_suffixes(batch, lms) for batch in _reverse(reduced, store))
    return _induce(text, edges, seeds, max_lcp, store)


def select(
    batches: Iterable[Suffixes], predicate: Callable[[Suffixes], np.ndarray]
) -> Iterator[Suffixes]:
    """Filter suffixes, recomputing each LCP as the minimum since the previous selected suffix."""
    sentinel = np.iinfo(np.int64).max
    carry = 0
    for batch in batches:
        selected = np.flatnonzero(predicate(batch))
        min_lcp = np.minimum.reduceat(
            np.append(batch.common, sentinel), np.append(0, selected + 1)
        )
        min_lcp[0] = min(min_lcp[0], carry)
        carry = min_lcp[-1]
        if len(selected):
            yield Suffixes(*(field[selected] for field in batch))._replace(
                common=min_lcp[:-1]
            )


def _reverse(batches: Iterable[Suffixes], store: SpillStore) -> Iterator[Suffixes]:
    stack, max_rank = [], 0
    for batch in batches:
        stack.append(store.put(np.stack(batch[:3])))
        max_rank = batch.ranks[-1]
    carry = 0
    while stack:
        positions, lcp, ranks = stack.pop()[:][:, ::-1]
        shifted_lcp = np.append(carry, lcp[:-1])
        yield Suffixes(
            positions, shifted_lcp, max_rank - ranks, np.zeros(len(ranks), bool)
        )
        carry = lcp[-1]


def _bucket_edges(text: PagedArray, block_size: int) -> np.ndarray:
    """Partition the alphabet into single frequent symbols and symbol ranges that fit in memory."""
    n_buckets = len(text) // min(
        block_size, max(len(text) // _MIN_BUCKETS, _MIN_BUCKET_SIZE)
    )
    positions = np.random.default_rng(0).integers(
        len(text), size=n_buckets * _SAMPLE_PER_BUCKET
    )
    splitters = np.sort(text.take(positions).astype(np.int64))
    splitters = splitters[_SAMPLE_PER_BUCKET // 2 :: _SAMPLE_PER_BUCKET]
    alphabet_size = max(int(symbols.max()) for symbols in text.blocks()) + 1
    return np.unique(np.concatenate([[0, alphabet_size], splitters, splitters + 1]))


def _find_lms_positions(text: PagedArray) -> Iterator[np.ndarray]:
    run_symbols = run_starts = np.empty(0, np.int64)
    offset = 0
    for symbols in text.blocks():
        run_symbols = np.concatenate([run_symbols[-2:], symbols])
        run_starts = np.concatenate([run_starts[-2:], offset + np.arange(len(symbols))])
        is_run_start = run_start_mask(run_symbols)
        run_symbols = run_symbols[is_run_start]
        run_starts = run_starts[is_run_start]
        is_s_type = run_symbols[1:] > run_symbols[:-1]
        yield run_starts[1:-1][is_s_type[1:] & ~is_s_type[:-1]]
        offset += len(symbols)


def _name_lms_substrings(
    text: PagedArray, batches: Iterable[Suffixes], store: SpillStore
) -> PagedArray:
    """Build the reduced text, which holds the rank of each LMS substring in text order."""
    n_names = 0

    def assign_names() -> Iterator[np.ndarray]:
        nonlocal n_names
        last_rank = -1
        for batch in batches:
            positions, ranks = (
                batch.positions[batch.induced],
                batch.ranks[batch.induced],
            )
            is_lms = text.take(np.maximum(positions - 1, 0)) > text.take(positions)
            if is_lms.any():
                ranks = ranks[is_lms]
                names = n_names + np.cumsum(np.diff(ranks, prepend=last_rank) != 0)
                n_names, last_rank = names[-1], ranks[-1]
                yield np.column_stack([positions[is_lms], names])

    in_text_order = sort_by_position(store, assign_names(), len(text))
    return PagedArray(store, (n_names - pairs[:, 1] for pairs in in_text_order))


def _to_lms_suffixes(reduced: Suffixes, lms_positions: PagedArray) -> Suffixes:
    positions = lms_positions.take(reduced.positions)
    lcp = lms_positions.take(reduced.positions + reduced.common) - positions
    return reduced._replace(positions=positions, common=lcp)


def _induce(
    text: PagedArray,
    edges: np.ndarray,
    lms_suffixes: Iterable[Suffixes],
    max_lcp: int,
    store: SpillStore,
) -> Iterator[Suffixes]:
    """Induce all suffixes in descending order from ascending LMS suffixes, propagating ties."""
    ascending = _InductionPass(text, 1, edges, max_lcp, store).run(lms_suffixes)
    l_type_suffixes = _reverse(select(ascending, lambda batch: batch.induced), store)
    return _InductionPass(text, -1, 1 - edges[::-1], max_lcp, store).run(
        l_type_suffixes
    )


class _InductionPass:
    """One pass over the alphabet. Symbols are multiplied by `sign`, so -1 sorts descending."""

    def __init__(
        self,
        text: PagedArray,
        sign: int,
        edges: np.ndarray,
        max_lcp: int,
        store: SpillStore,
    ):
        self._text = text
        self._sign = np.int64(sign)
        self._edges = edges
        self._max_common = max_lcp
        self._block = store.block
        self._waiting = BucketQueue(store, edges)
        self._seeds = BucketQueue(store, edges)
        # Sentinel rank for a remainder in the same batch. Sorts after all ranks, before all seeds.
        self._unranked = len(text) + 1
        self._last = np.array([edges[0] - 1, 0, len(text), 0])
        self._last_rank = 0

    def run(self, seeds: Iterable[Suffixes]) -> Iterator[Suffixes]:
        """Yield the sorted seeds merged with all the suffixes they induce."""
        if self._sign > 0:
            self._waiting.push(self._tuples(np.array([len(self._text) - 1]), 0, 0))
        for batch in seeds:
            tuples = self._tuples(
                batch.positions, self._unranked + 1 + batch.ranks, batch.common
            )
            self._seeds.push(tuples.take(_stable_order(tuples[:, _SYMBOL]), axis=0))
        for bucket in range(len(self._edges) - 1):
            for tuples, is_new_rank, pending in self._pop(bucket):
                yield self._emit(tuples, is_new_rank, pending)

    def _pop(
        self, bucket: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | bool]]:
        """Yield sorted batches, with masks for tuples that start a rank or still need to induce."""
        queues = (self._waiting, self._seeds)
        if self._edges[bucket + 1] - self._edges[bucket] > 1:
            if parts := [part for queue in queues for part in queue.drain(bucket)]:
                yield self._sort_with_chains(
                    np.concatenate(parts), bucket, len(self._text)
                )
            return
        # A single-symbol bucket is already sorted, so it can be streamed regardless of its size.
        for queue in queues:
            for tuples in queue.drain(bucket):
                is_new_rank = run_start_mask(tuples[:, _REMAINDER])
                is_new_rank[0] = (tuples[0, :_POSITION] != self._last[:_POSITION]).any()
                if (
                    is_new_rank[0]
                    and len(tuples) <= _RUN_BUDGET
                    and not queue.holds(bucket)
                ):
                    yield self._sort_with_chains(
                        tuples, bucket, _RUN_BUDGET // len(tuples)
                    )
                else:
                    yield tuples, is_new_rank, True

    def _sort_with_chains(
        self, tuples: np.ndarray, bucket: int, max_depth: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort a batch together with the chains of suffixes that it induces in its own bucket."""
        layers = [tuples]
        links = [np.full(len(tuples), -1)]
        start = 0
        while len(layers) <= max_depth and len(layers[-1]):
            prev_symbols, induces = self._predecessors(layers[-1])
            rows = np.flatnonzero(induces & (prev_symbols < self._edges[bucket + 1]))
            links.append(start + rows)
            start += len(layers[-1])
            layers.append(
                self._tuples(layers[-1][rows, _POSITION] - 1, self._unranked, 0)
            )
        tuples = np.concatenate(layers)
        remainder_rows = np.concatenate(links)
        pending = np.ones(len(tuples), bool)
        pending[remainder_rows[len(layers[0]) :]] = False
        symbols = tuples[:, _SYMBOL] - self._edges[bucket]
        keys = symbols * 2 * self._unranked + tuples[:, _REMAINDER]
        order, ranks = _sort_chains(keys, remainder_rows)
        return tuples.take(order, axis=0), run_start_mask(ranks[order]), pending[order]

    def _emit(
        self, tuples: np.ndarray, is_new_rank: np.ndarray, pending: np.ndarray | bool
    ) -> Suffixes:
        """Rank a sorted batch, finalize its LCP values and enqueue the suffixes it induces."""
        positions = tuples[:, _POSITION].copy()
        lcp = tuples[:, _COMMON].copy()
        ranks = self._last_rank + np.cumsum(is_new_rank)
        prev_symbols, induces = self._predecessors(tuples)
        rows = np.flatnonzero(induces & pending)
        rows = rows[_stable_order(prev_symbols[rows])]
        induced_lcp = np.zeros(len(rows), np.int64)
        if self._max_common:
            prev_positions = np.append(self._last[_POSITION], positions[:-1])
            lcp = self._extend(lcp, positions, prev_positions)
            # Prepending the same symbol to two suffixes increases their LCP by one.
            ties = np.flatnonzero(~run_start_mask(prev_symbols[rows]))
            downcast_lcp = lcp.astype(np.min_scalar_type(self._max_common + 1))
            induced_lcp[ties] = 1 + _range_minima(
                downcast_lcp, rows[ties - 1] + 1, rows[ties] + 1
            )
        self._waiting.push(self._tuples(positions[rows] - 1, ranks[rows], induced_lcp))
        self._last, self._last_rank = tuples[-1].copy(), ranks[-1]
        return Suffixes(positions, lcp, ranks, tuples[:, _REMAINDER] <= self._unranked)

    def _tuples(
        self,
        positions: np.ndarray,
        remainder_ranks: np.ndarray | int,
        lcp: np.ndarray | int,
    ) -> np.ndarray:
        tuples = np.empty((len(positions), 4), np.int64)
        tuples[:, _SYMBOL] = self._sign * self._text.take(positions)
        tuples[:, _REMAINDER] = remainder_ranks
        tuples[:, _POSITION] = positions
        tuples[:, _COMMON] = lcp
        return tuples

    def _predecessors(self, tuples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's preceding symbol and whether this pass induces that predecessor."""
        positions = tuples[:, _POSITION] - 1
        prev_symbols = self._sign * self._text.take(np.maximum(positions, 0))
        is_seed = tuples[:, _REMAINDER] > self._unranked
        return prev_symbols, (positions >= 0) & (
            prev_symbols >= tuples[:, _SYMBOL] + is_seed
        )

    def _extend(
        self, lower_bounds: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Extend LCP values from their lower bounds by comparing progressively wider slices."""
        limits = np.minimum(self._max_common, len(self._text) - np.maximum(left, right))
        lcp = np.minimum(lower_bounds, limits)
        rows = np.flatnonzero(lcp < limits)
        take = self._text.take
        rows = rows[take((left + lcp)[rows]) == take((right + lcp)[rows])]
        width = 2
        while len(rows):
            width = max(1, min(4 * width, self._block // len(rows)))
            offsets = np.minimum(
                lcp[rows, None] + np.arange(width), limits[rows, None] - 1
            )
            equal = take(left[rows, None] + offsets) == take(
                right[rows, None] + offsets
            )
            n_matched = np.where(equal.all(axis=1), width, equal.argmin(axis=1))
            lcp[rows] = np.minimum(lcp[rows] + n_matched, limits[rows])
            rows = rows[(n_matched == width) & (lcp[rows] < limits[rows])]
        return lcp


def _stable_order(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort. Packing indices into the values makes it several times faster."""
    bits = len(values).bit_length()
    return np.sort(values << bits | np.arange(len(values))) & (2**bits - 1)


def _group_starts(sorted_keys: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(
        run_start_mask(sorted_keys) * np.arange(len(sorted_keys))
    )


def _sort_chains(keys: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and rank rows by key, breaking ties by the keys along `links` using prefix doubling."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = _group_starts(keys[order])
    rows = np.flatnonzero(links >= 0)
    while len(rows):
        pairs = ranks[rows] * len(keys) + ranks[links[rows]]
        pair_order = np.argsort(pairs)
        rows = rows[pair_order]
        shift = ranks[rows] - _group_starts(ranks[rows])
        order[shift + np.arange(len(rows))] = rows
        ranks[rows] = shift + _group_starts(pairs[pair_order])
        links[rows] = links[links[rows]]
        rows = rows[links[rows] >= 0]
    return order, ranks


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries, building one level of a sparse table at a time."""
    minima, lengths = values[starts], stops - starts
    rows, width = np.flatnonzero(lengths > 1), 1
    while len(rows):
        covered = lengths[rows] <= 2 * width
        done, rows = rows[covered], rows[~covered]
        minima[done] = np.minimum(values[starts[done]], values[stops[done] - width])
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima
