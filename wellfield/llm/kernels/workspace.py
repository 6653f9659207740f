"""Arrays and a priority queue that spill to disk when they exceed a memory budget.

Spill files are anonymous temporary files in Spark's local directory and do not outlive the task.
"""

from __future__ import annotations

import os
import tempfile
from collections import deque
from collections.abc import Iterator, Sequence
from typing import IO

import numpy as np

# Pad arrays so that eight-byte reads stay in bounds up to the last element.
PADDING = 8

_ARRAY_OVERHEAD = 160


class Workspace:
    """Limits a task's memory usage to roughly ``memory_bytes``, regardless of data size."""

    def __init__(self, memory_bytes: int):
        self.largest_array = memory_bytes // 8
        self.chunk = max(memory_bytes // 2048, 4)

    def file(self) -> IO[bytes]:
        spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
        return tempfile.TemporaryFile(dir=spill_dir or None)

    def array(self, size: int, dtype: np.dtype | type) -> np.ndarray:
        """Allocate a zero-filled array, in memory if small enough and memory-mapped otherwise."""
        if size * np.dtype(dtype).itemsize <= self.largest_array:
            return np.zeros(size + PADDING, dtype)[:size]
        with self.file() as file:
            mapped = np.memmap(file, dtype, "w+", shape=size + PADDING)
        return np.frombuffer(mapped.data, dtype)[:size]

    def slices(self, size: int) -> list[slice]:
        return [
            slice(start, min(start + self.chunk, size))
            for start in range(0, size, self.chunk)
        ]


class GrowingArray:
    """An append-only dynamic array allocated from a workspace."""

    def __init__(self, workspace: Workspace, dtype: np.dtype | type, capacity: int = 0):
        self._space = workspace
        self._array = workspace.array(capacity, dtype)
        self.size = 0

    def append(self, values: np.ndarray) -> None:
        end = self.size + len(values)
        if end > len(self._array):
            resized = self._space.array(2 * end, self._array.dtype)
            resized[: self.size] = self.values
            self._array = resized
        self._array[self.size : end], self.size = values, end

    @property
    def values(self) -> np.ndarray:
        return self._array[: self.size]


class BucketQueue:
    """A priority queue of tuples with a small number of priorities, FIFO within each priority.

    Tuples are pushed and popped in columnar batches, one array per field. When the buffered
    batches exceed the memory budget, they are concatenated per priority and spilled to disk.
    """

    def __init__(self, workspace: Workspace, num_priorities: int):
        self._space = workspace
        self._held = 0
        self._file = None
        self._recent: list[deque] = [deque() for _ in range(num_priorities)]
        self._spilled: list[deque] = [deque() for _ in range(num_priorities)]
        self._types: list[np.dtype] = []

    def push(self, priority: int, *fields: np.ndarray) -> None:
        self._recent[priority].append([field.copy() for field in fields])
        self._held += _estimate_memory_bytes(fields)
        if self._held > self._space.largest_array:
            self._types = [field.dtype for field in fields]
            self._spill()

    def drain(self, priority: int) -> Iterator[list[np.ndarray]]:
        """Pop all tuples with ``priority`` in chunks, including any pushed during iteration."""
        return self._chunks(self._spilled[priority], self._recent[priority])

    def close(self) -> None:
        if self._file:
            self._file.close()

    def _chunks(self, spilled: deque, buffered: deque) -> Iterator[list[np.ndarray]]:
        while spilled or buffered:
            batches, num_rows = [], 0
            while (spilled or buffered) and num_rows < self._space.chunk:
                if spilled:
                    batches.append(self._read(*spilled.popleft()))
                else:
                    batches.append(buffered.popleft())
                    self._held -= _estimate_memory_bytes(batches[-1])
                num_rows += len(batches[-1][0])
            yield [np.concatenate(field) for field in zip(*batches)]

    def _spill(self) -> None:
        self._file = self._file or self._space.file()
        for spilled, buffered in zip(self._spilled, self._recent):
            for fields in self._chunks(deque(), buffered):
                spilled.append((self._file.seek(0, os.SEEK_END), len(fields[0])))
                self._file.writelines(map(np.asarray, fields, self._types))

    def _read(self, offset: int, num_rows: int) -> list[np.ndarray]:
        self._file.seek(offset)
        return [
            np.frombuffer(self._file.read(num_rows * dtype.itemsize), dtype)
            for dtype in self._types
        ]


def _estimate_memory_bytes(fields: Sequence[np.ndarray]) -> int:
    return sum(field.nbytes + _ARRAY_OVERHEAD for field in fields)
