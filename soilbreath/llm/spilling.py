"""Task-local arrays and priority queues that spill to disk when they exceed a memory budget."""

import uuid
import weakref
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator

import numpy as np
from pyarrow import fs

from soilbreath.llm.arrays import run_start_mask
from soilbreath.scale.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_BLOCKS_PER_PAGE = 16


class SpillStore:
    """Keeps arrays in memory up to a budget and spills the rest to a subdirectory of `parent_dir`.

    Arrays are processed `block` items at a time. The subdirectory is created on the first spill
    and deleted when the context manager exits.
    """

    def __init__(
        self, parent_dir: str, memory_bytes: int = 128 << 20, block: int = 1 << 18
    ):
        self.block = block
        self.spilled_bytes = 0
        self._parent = parent_dir
        self._free_bytes = memory_bytes
        self._filesystem = self._folder = None

    def __enter__(self) -> "SpillStore":
        return self

    def __exit__(self, *_: object) -> None:
        if self._folder:
            self._filesystem.delete_dir(self._folder)
            self._folder = None

    def put(self, array: np.ndarray) -> "np.ndarray | _SpilledArray":
        """Store an array and return a sliceable handle. Storage is freed on garbage collection."""
        if array.nbytes <= self._free_bytes:
            self._free_bytes -= array.nbytes
            in_memory = array.copy()
            weakref.finalize(in_memory, self._release, array.nbytes)
            return in_memory
        if not self._folder:
            self._filesystem, parent_dir = fs.FileSystem.from_uri(self._parent)
            self._folder = f"{parent_dir}/spill-{uuid.uuid4().hex}"
            self._filesystem.create_dir(self._folder)
        spilled = _SpilledArray(
            self._filesystem, f"{self._folder}/{self.spilled_bytes}", array
        )
        self.spilled_bytes += array.nbytes
        weakref.finalize(spilled, self._delete, spilled.path)
        return spilled

    def _release(self, n_bytes: int) -> None:
        self._free_bytes += n_bytes

    def _delete(self, path: str) -> None:
        if self._folder:
            self._filesystem.delete_file(path)


class _SpilledArray:
    def __init__(self, filesystem: fs.FileSystem, path: str, array: np.ndarray):
        self._filesystem, self.path = filesystem, path
        self._dtype = array.dtype
        self._shape = array.shape
        self._row_bytes = array.nbytes // len(array)
        with filesystem.open_output_stream(path) as file:
            file.write(array.tobytes())

    def __getitem__(self, row_slice: slice) -> np.ndarray:
        start, stop, _ = row_slice.indices(self._shape[0])
        with self._filesystem.open_input_file(self.path) as file:
            data = file.read_at(
                (stop - start) * self._row_bytes, start * self._row_bytes
            )
        return np.frombuffer(data, self._dtype).reshape(-1, *self._shape[1:])


class PagedArray:
    """A read-only numeric array that needs at most one page in memory at a time."""

    def __init__(self, store: SpillStore, chunks: Iterable[np.ndarray]):
        self._block = store.block
        self._page_size = store.block * _BLOCKS_PER_PAGE
        self._pages, self._length = [], 0
        for page in _rechunk(chunks, self._page_size):
            self._pages.append(store.put(page))
            self._length += len(page)

    def __len__(self) -> int:
        return self._length

    def blocks(self) -> Iterator[np.ndarray]:
        """Yield all values in order, one block at a time."""
        for start in range(0, self._length, self._block):
            page, offset = divmod(start, self._page_size)
            yield self._pages[page][offset : offset + self._block]

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at `indices`, reading each required page once."""
        if len(self._pages) == 1:
            return self._pages[0][:].take(indices)
        pages, offsets = np.divmod(indices, self._page_size)
        values = np.empty(indices.shape, np.int64)
        for page in np.unique(pages):
            page_offsets = offsets[pages == page]
            start = page_offsets.min()
            values[pages == page] = self._pages[page][start : page_offsets.max() + 1][
                page_offsets - start
            ]
        return values


class BucketQueue:
    """A monotone priority queue of integer tuples, whose first field is the priority.

    Bucket `i` covers priorities from `boundaries[i]` up to the next boundary. Each push stores one
    sorted run, and each bucket tracks its slices of those runs. Equal priorities are dequeued in
    FIFO order.
    """

    def __init__(self, store: SpillStore, boundaries: np.ndarray):
        self._store, self._edges = store, boundaries
        self._slices: dict[int, deque] = defaultdict(deque)

    def push(self, rows: np.ndarray) -> None:
        """Enqueue rows, which must already be sorted by priority."""
        run = self._store.put(rows)
        offsets = np.append(np.searchsorted(rows[:, 0], self._edges), len(rows))
        for bucket in np.flatnonzero(run_start_mask(offsets)[1:]).tolist():
            self._slices[bucket].append(
                (run, int(offsets[bucket]), int(offsets[bucket + 1]))
            )

    def holds(self, bucket: int) -> bool:
        return bool(self._slices[bucket])

    def drain(self, bucket: int) -> Iterator[np.ndarray]:
        """Drain a bucket in roughly block-sized batches, including rows pushed while draining."""
        slices = self._slices[bucket]
        while slices:
            parts, size = [], 0
            while slices and size < self._store.block:
                run, start, stop = slices.popleft()
                parts.append(run[start:stop])
                size += stop - start
            yield np.concatenate(parts)


def sort_by_position(
    store: SpillStore, chunks: Iterable[np.ndarray], upper_bound: int
) -> Iterator[np.ndarray]:
    """Externally sort rows by their first field, which must be unique and below `upper_bound`."""
    boundaries = np.arange(0, upper_bound, store.block)
    queue = BucketQueue(store, boundaries)
    for chunk in chunks:
        queue.push(_sorted_rows(chunk))
    for bucket in filter(queue.holds, range(len(boundaries))):
        yield _sorted_rows(np.concatenate(list(queue.drain(bucket))))


def _sorted_rows(rows: np.ndarray) -> np.ndarray:
    return rows.take(np.argsort(rows[:, 0]), axis=0)


def _rechunk(chunks: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    pending, n_pending = [], 0
    for chunk in chunks:
        pending.append(chunk)
        n_pending += len(chunk)
        if n_pending >= size:
            *full_chunks, remainder = np.split(
                np.concatenate(pending), range(size, n_pending + 1, size)
            )
            yield from full_chunks
            pending, n_pending = [remainder], len(remainder)
    if n_pending:
        yield np.concatenate(pending)
