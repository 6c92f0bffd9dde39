"""Sequences and priority queues of integer rows that spill to files when a task exceeds its memory budget.

Spill files are written once and read in full, so they work on any shared storage.
"""

import uuid
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from placesieve.task_storage import resolve_arrow_path


class _SpillFile(NamedTuple):
    path: str
    shape: tuple[int, ...]


class SpillArea:
    """Stores blocks of 32-bit integers in memory, spilling to a new subdirectory of ``spill_dir`` when full.

    Half of ``memory_bytes`` is used for stored blocks. The rest is reserved for working blocks of ``block_rows`` rows.
    """

    def __init__(self, spill_dir: str, memory_bytes: int):
        self.block_rows = max(memory_bytes // 4096, 16)
        self.spilled_bytes = 0
        self._room = memory_bytes // 2
        self._own_folder = f"{spill_dir}/{uuid.uuid4().hex}"
        self._file_system = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        if self._file_system is not None:
            self._file_system.delete_dir(self._own_folder)

    def put(self, block: np.ndarray) -> np.ndarray | _SpillFile:
        """Store a block and return a handle for retrieving it."""
        block = np.require(block, np.int32, ["C_CONTIGUOUS", "OWNDATA"])
        if block.nbytes <= self._room:
            self._room -= block.nbytes
            return block
        if self._file_system is None:
            self._file_system, self._own_folder = resolve_arrow_path(self._own_folder)
            self._file_system.create_dir(self._own_folder)
        spill_file = _SpillFile(f"{self._own_folder}/{self.spilled_bytes}", block.shape)
        with self._file_system.open_output_stream(
            spill_file.path, compression="lz4"
        ) as stream:
            stream.write(block.tobytes())
        self.spilled_bytes += block.nbytes
        return spill_file

    def read(self, handle: np.ndarray | _SpillFile) -> np.ndarray:
        """Return a stored block without removing it."""
        if isinstance(handle, np.ndarray):
            return handle
        with self._file_system.open_input_stream(
            handle.path, compression="lz4"
        ) as stream:
            return np.frombuffer(bytearray(stream.read()), np.int32).reshape(
                handle.shape
            )

    def take(self, handle: np.ndarray | _SpillFile) -> np.ndarray:
        """Remove and return a stored block, releasing its memory budget or deleting its spill file."""
        block = self.read(handle)
        if isinstance(handle, np.ndarray):
            self._room += block.nbytes
        else:
            self._file_system.delete_file(handle.path)
        return block


def rechunk_blocks(
    blocks: Iterable[np.ndarray], block_rows: int, overlap: int = 0
) -> Iterator[np.ndarray]:
    """Rechunk into blocks that start every ``block_rows`` rows and extend ``overlap`` rows into the next block."""
    pending, num_pending_rows = [], 0
    for block in blocks:
        pending.append(block)
        num_pending_rows += len(block)
        if num_pending_rows >= block_rows + overlap:
            buffer = np.concatenate(pending)
            while len(buffer) >= block_rows + overlap:
                yield buffer[: block_rows + overlap]
                buffer = buffer[block_rows:]
            pending, num_pending_rows = [buffer], len(buffer)
    for start in range(0, num_pending_rows, block_rows):
        yield np.concatenate(pending)[start : start + block_rows + overlap]


class BlockSequence:
    """A write-once sequence of blocks."""

    def __init__(self, spill_area: SpillArea, blocks: Iterable[np.ndarray]):
        self._area = spill_area
        self._handles = [spill_area.put(block) for block in blocks if len(block)]

    def __getitem__(self, index: int) -> np.ndarray:
        return self._area.read(self._handles[index])

    def __iter__(self) -> Iterator[np.ndarray]:
        return map(self._area.read, self._handles)

    def unwind(self) -> Iterator[np.ndarray]:
        """Remove and yield the blocks in reverse order."""
        while self._handles:
            yield self._area.take(self._handles.pop())

    def release(self) -> None:
        """Release all blocks."""
        deque(self.unwind(), maxlen=0)


def stable_argsort(priorities: np.ndarray) -> np.ndarray:
    """Return the stable sort order of small non-negative integers, using radix sort when they fit in 16 bits."""
    return np.argsort(
        priorities.astype(np.min_scalar_type(priorities.max(initial=0))), kind="stable"
    )


class BucketQueue:
    """A priority queue of rows with small integer priorities. Rows with equal priority are popped in FIFO order."""

    _BUFFERED_BLOCKS = 4

    def __init__(self, spill_area: SpillArea):
        self._area = spill_area
        self._stored: dict[int, deque] = defaultdict(deque)
        self._buffered: dict[int, list[np.ndarray]] = defaultdict(list)
        self._pushed = 0

    def push(self, priorities: np.ndarray, rows: np.ndarray) -> None:
        """Enqueue rows with their corresponding priorities."""
        if (priorities[1:] < priorities[:-1]).any():
            order = stable_argsort(priorities)
            priorities = priorities[order]
            rows = rows.take(order, 0)
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(priorities, prepend=-1)).tolist(), len(rows)]
        ):
            self._buffered[priorities.item(start)].append(rows[start:end])
        self._pushed += len(rows)
        if self._pushed >= self._BUFFERED_BLOCKS * self._area.block_rows:
            for priority, chunks in self._buffered.items():
                self._stored[priority].extend(
                    map(self._area.put, rechunk_blocks(chunks, self._area.block_rows))
                )
            self._buffered.clear()
            self._pushed = 0

    def pop(self, priority: int) -> Iterator[np.ndarray]:
        """Dequeue the rows with the given priority block by block, including any pushed during iteration."""
        handles = self._stored[priority]
        while handles or priority in self._buffered:
            chunks = [] if handles else self._buffered.pop(priority)
            while handles and sum(map(len, chunks)) < self._area.block_rows // 2:
                chunks.append(self._area.take(handles.popleft()))
            yield np.concatenate(chunks)

    def pop_all(self) -> Iterator[np.ndarray]:
        """Drain the queue in priority order, yielding one block per priority. Each block must fit in memory."""
        for priority in sorted(self._stored.keys() | self._buffered.keys()):
            yield np.concatenate(list(self.pop(priority)))


def gather_rows(
    spill_area: SpillArea,
    table_blocks: Iterable[np.ndarray],
    requests: Iterable[np.ndarray],
) -> Iterator[np.ndarray]:
    """Yield the table rows for each block of row indices, in a single scan of the table's fixed-size blocks."""
    lookup_queue = BucketQueue(spill_area)
    result_queue = BucketQueue(spill_area)
    for request_id, row_indices in enumerate(requests):
        block, offsets = np.divmod(row_indices, spill_area.block_rows)
        lookup_queue.push(
            block,
            np.column_stack(
                [
                    offsets,
                    np.full_like(offsets, request_id),
                    np.arange(len(offsets), dtype=offsets.dtype),
                ]
            ),
        )
    for block_index, block in enumerate(table_blocks):
        for lookups in lookup_queue.pop(block_index):
            offsets, request_id, output_positions = lookups.T
            result_queue.push(
                request_id, np.column_stack([block.take(offsets, 0), output_positions])
            )
    for results in result_queue.pop_all():
        order = np.empty(len(results), np.intp)
        order[results[:, -1]] = np.arange(len(results))
        yield results.take(order, 0)[:, :-1]
