"""Numpy helpers for the text operators' work inside tasks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from soilbreath.scale.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# The odd number nearest to 2**64 over the golden ratio. Products with it are well mixed on top.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 2**64))
_CHUNK_BYTES = 1 << 17
CHUNK_ROWS = 256


def iter_values(column: pa.Array) -> Iterator:
    """The values of an Arrow column as Python objects, one at a time."""
    return (value.as_py() for value in column)


def iter_chunks(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Whole texts in lists of up to `CHUNK_ROWS`, small enough to work on in the CPU's cache."""
    chunk, size = [], 0
    for text in texts:
        if chunk and (size + len(text) > _CHUNK_BYTES or len(chunk) == CHUNK_ROWS):
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each element differs from the one before it. The first does."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, followed by the total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all the ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of ordered pairs, whose high bits are the best mixed."""
    mixed = first * MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    mixed *= MULTIPLIER
    return mixed


class SubstringHasher:
    """Polynomial hashes of any substrings of a buffer, from one pass of prefix sums."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.empty(0, np.uint64)

    def __call__(
        self, data: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        if len(self._powers) <= len(data):
            size = max(len(data) + 1, 2 * _CHUNK_BYTES)
            self._powers = np.cumprod(np.full(size, MULTIPLIER))
            self._inverses = np.cumprod(np.full(size, _INVERSE)) * MULTIPLIER
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._powers[: len(data)] * data, out=sums[1:])
        return (sums[ends] - sums[starts]) * self._inverses[starts]


class Words(NamedTuple):
    """The words of several texts: the bytes they lie in, their bounds and their text's index."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "Words":
        """Split at spaces and ASCII control characters."""
        data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
        edges = np.flatnonzero(run_start_mask(data > 0x20))[1:]
        starts, ends = edges[::2], edges[1::2]
        firsts = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        return cls(
            data, starts, ends, np.repeat(np.arange(len(texts)), np.diff(firsts))
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """The logistic function, in a form that can't overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
