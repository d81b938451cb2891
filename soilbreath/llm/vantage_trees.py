"""Vantage-point trees for grouping 64-bit fingerprints within a Hamming radius.

Each node partitions fingerprints by distance to its vantage point. By the triangle inequality,
these distances differ by at most `r` for two fingerprints `r` apart. If the inner and outer
branches overlap by `r`, every close pair shares a branch, so each can be searched independently.

On all 64 bits, an overlap of 4 covers over a third of a node's points and the tree grows almost
quadratically. A forest scales much better. The bits are divided into enough bands that a close
pair differs by at most one bit in some band. Each band gets its own tree, with an overlap of one.
The leaves then hold about n**1.3 entries for n fingerprints.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import xxhash

from soilbreath.scale.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_ALL_BITS = 2**64 - 1
_LEAF_SIZE = 256
_VANTAGE_TRIES = 8
# Fraction of a node's points in its larger branch: the early-stopping threshold and upper limit.
_GOOD_SHARE, _WORST_SHARE = 0.65, 0.9


class Metric(NamedTuple):
    """Hamming distance restricted to the bits of `mask`, with a search `radius`."""

    mask: int
    radius: int

    def distances(self, points: np.ndarray, vantage: int) -> np.ndarray:
        return np.bitwise_count((points ^ np.uint64(vantage)) & np.uint64(self.mask))


class Split(NamedTuple):
    """Two overlapping branches. The outer one starts at distance `boundary` from `vantage`."""

    metric: Metric
    vantage: int
    boundary: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = self.metric.distances(points, self.vantage)
        inner = points[distances < self.boundary + self.metric.radius]
        return inner, points[distances >= self.boundary]


class Node(NamedTuple):
    """A split and its subtrees. Leaves are shard IDs."""

    split: Split
    inner: "Node | int"
    outer: "Node | int"


def plan_shards(sample: np.ndarray, radius: int, leaf_size: int) -> list[Node | int]:
    """Build a forest whose leaves each hold at most about `leaf_size` points of the sample.

    The sample only affects shard balance. In any forest, every close pair shares a shard.
    """
    shard_ids = count()

    def build_tree(points: np.ndarray, metric: Metric) -> Node | int:
        split = (
            _choose_split(points, metric, radius) if len(points) > leaf_size else None
        )
        if split is None:
            return next(shard_ids)
        return Node(
            split, *(build_tree(branch, metric) for branch in split.branches(points))
        )

    return [
        build_tree(sample, metric)
        for metric in _part_metrics(radius, interleaved=False)
    ]


def route_to_shards(
    forest: list[Node | int], points: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the ID and assigned points of each non-empty shard."""
    stack = [(tree, points) for tree in forest]
    while stack:
        node, node_points = stack.pop()
        if not len(node_points):
            continue
        if isinstance(node, int):
            yield node, node_points
        else:
            stack.extend(
                zip((node.inner, node.outer), node.split.branches(node_points))
            )


def find_components_within_radius(points: np.ndarray, radius: int) -> np.ndarray:
    """Label each point with the smallest point in its connected component.

    `points` must be sorted and distinct. Points at most `radius` apart are connected. Pairs are
    merged as they are found, so memory use stays linear even for a dense cluster.
    """
    parents = np.arange(len(points))
    # Sharding already split on a contiguous band of bits, so use interleaved bands here.
    for metric in _part_metrics(radius, interleaved=True):
        for leaf in _iter_leaves(points, metric, radius):
            for left, right in _close_pairs(leaf, radius):
                _union_sets(
                    parents,
                    np.searchsorted(points, left),
                    np.searchsorted(points, right),
                )
    return points[_find_roots(parents, np.arange(len(points)))]


def _part_metrics(radius: int, interleaved: bool) -> list[Metric]:
    n_bands = radius // 2 + 1
    masks = [0] * n_bands
    for bit in range(64):
        masks[bit % n_bands if interleaved else bit * n_bands // 64] |= 1 << bit
    return [Metric(mask, radius // n_bands) for mask in masks]


def _choose_split(points: np.ndarray, band_metric: Metric, radius: int) -> Split | None:
    """Return the most balanced of a few splits, trying all bits if the band splits poorly."""
    best_split, best_share = None, _WORST_SHARE
    for metric in (band_metric, Metric(_ALL_BITS, radius)):
        for attempt in range(1, _VANTAGE_TRIES + 1):
            vantage = _choose_vantage_point(points, attempt)
            histogram = np.bincount(
                metric.distances(points, vantage) + 1, minlength=66 + radius
            )
            cdf = np.cumsum(histogram) / len(points)
            shares = np.maximum(cdf[metric.radius : metric.radius + 65], 1 - cdf[:65])
            if shares.min() < best_share:
                best_split = Split(metric, vantage, int(shares.argmin()))
                best_share = shares.min()
            if best_share <= _GOOD_SHARE:
                return best_split
    return best_split


def _choose_vantage_point(points: np.ndarray, attempt: int) -> int:
    """Alternate between data points and hashed points, which split dense clusters much better."""
    point = points[attempt * len(points) // (_VANTAGE_TRIES + 1)]
    return (
        int(point)
        if attempt % 2
        else xxhash.xxh64_intdigest(point.tobytes(), len(points))
    )


def _iter_leaves(
    points: np.ndarray, metric: Metric, radius: int
) -> Iterator[np.ndarray]:
    stack = [points]
    while stack:
        node_points = stack.pop()
        split = (
            _choose_split(node_points, metric, radius)
            if len(node_points) > _LEAF_SIZE
            else None
        )
        if split is None:
            yield node_points
        else:
            stack.extend(split.branches(node_points))


def _close_pairs(
    leaf: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    batch_size = max(1, _LEAF_SIZE**2 // max(1, len(leaf)))
    for start in range(0, len(leaf), batch_size):
        rows = leaf[start : start + batch_size]
        columns = leaf[start:]
        matches = np.flatnonzero(np.bitwise_count(rows[:, None] ^ columns) <= radius)
        if len(matches) > len(rows):
            yield rows[matches // len(columns)], columns[matches % len(columns)]


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while ((ancestors := parents[roots]) != roots).any():
        roots = parents[nodes] = ancestors
    return roots


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        disjoint = left != right
        left, right = left[disjoint], right[disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
