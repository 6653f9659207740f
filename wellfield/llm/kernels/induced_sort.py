"""Build the suffix array and LCP array of one shard by external-memory induced sorting.

Based on Nong, Zhang and Chan (2009) and Bingmann, Fischer and Osipov (2013). A suffix is *S-type*
(``rising``) if it is smaller than the next suffix in the text, and *L-type* otherwise. An S-type
suffix preceded by an L-type one is *LMS* (leftmost S-type). Once the LMS suffixes are sorted, an
ascending scan sorts the L-type suffixes and a descending scan sorts the S-type ones: each suffix
popped from a priority queue pushes its predecessor, along with the length of the longest common
prefix (LCP) with its neighbour in the queue. The LMS suffixes are sorted by recursing on a reduced
text of at most half the length.

The queue is range-partitioned by symbol so that numpy can process tuples in bulk. A *partition* is
either one symbol of any frequency, or several symbols with at most one chunk of suffixes in total.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing
from itertools import chain
from typing import NamedTuple

import numpy as np

from wellfield.llm.kernels.arrays import run_start_mask
from wellfield.llm.kernels.workspace import BucketQueue, GrowingArray, Workspace


class SuffixRun(NamedTuple):
    """Sorted suffix positions and the LCP of each with the previous suffix (0 if unknown)."""

    starts: np.ndarray
    shared: np.ndarray


def sorted_suffixes(
    text: np.ndarray, max_lcp: int, workspace: Workspace
) -> Iterator[SuffixRun]:
    """Yield all suffixes of ``text`` in descending order, in chunks.

    ``text`` must be a byte array allocated by ``workspace``. LCP values are capped at ``max_lcp``.
    """
    return (
        _RecursionLevel(text, np.arange(257), max_lcp, workspace).suffixes()
        if len(text)
        else iter(())
    )


class _RecursionLevel:
    """One level of the recursion. Consecutive ``edges`` bound the symbol range of a partition."""

    def __init__(
        self, text: np.ndarray, edges: np.ndarray, max_lcp: int, workspace: Workspace
    ):
        self.text = text
        self.edges = edges
        self.cap = max_lcp
        self.space = workspace
        self.place = np.int32 if len(text) < 1 << 30 else np.int64
        self.length = np.min_scalar_type(max_lcp + 1)
        self.words = np.ndarray(len(text) + 1, "<u8", text.base, strides=text.itemsize)
        self.rising = self._classify()

    def suffixes(self) -> Iterator[SuffixRun]:
        return self._induce(self._sorted_valleys(), self.cap)

    def _classify(self) -> np.ndarray:
        is_s_type = self.space.array(len(self.text), bool)
        for chunk in reversed(self.space.slices(len(self.text) - 1)):
            symbols = self.text[chunk]
            next_symbols = self.text[1:][chunk]
            is_less = np.append(symbols < next_symbols, is_s_type[chunk.stop])
            # In a run of equal symbols, every suffix has the same type as the last one.
            ties = np.flatnonzero(symbols == next_symbols)
            run_ends = ties[np.diff(ties, append=-1) != 1] + 1
            is_less[ties] = is_less[run_ends[np.searchsorted(run_ends, ties)]]
            is_s_type[chunk] = is_less[:-1]
        return is_s_type

    def _sorted_valleys(self) -> Iterator[SuffixRun]:
        """Yield the LMS suffixes in descending order by recursing on the LMS substring ranks."""
        lms_buffer = GrowingArray(self.space, self.place, len(self.text) // 2 + 1)
        lms_ordinals = self.space.array(len(self.text), self.place)
        for chunk in self.space.slices(len(self.text) - 1):
            starts = (
                np.flatnonzero(self.rising[1:][chunk] > self.rising[chunk])
                + chunk.start
                + 1
            )
            lms_ordinals[starts] = np.arange(len(starts)) + lms_buffer.size + 1
            lms_buffer.append(starts)
        lms_buffer.append([len(self.text)])
        if lms_buffer.size == 1:
            return
        lms_starts = lms_buffer.values
        reduced_text, edges = self._name_stretches(lms_starts, lms_ordinals)
        del lms_ordinals
        # Each reduced symbol covers at least two original symbols, so the LCP cap can be halved.
        prev_start = None
        for lms_idx, reduced_lcp in _RecursionLevel(
            reduced_text, edges, -(-self.cap // 2), self.space
        ).suffixes():
            starts = lms_starts[lms_idx]
            min_lcp = np.minimum(lms_starts[lms_idx + reduced_lcp] - starts, self.cap)
            neighbours = _lag(starts, prev_start, len(self.text))
            lcp = min_lcp + self._compare(
                starts + min_lcp, neighbours + min_lcp, self.cap - min_lcp
            )
            prev_start = starts[-1]
            yield SuffixRun(starts, lcp.astype(self.length))

    def _name_stretches(
        self, lms_starts: np.ndarray, lms_ordinals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the reduced text (the rank of each LMS substring) and its partition edges."""
        num_lms = len(lms_starts) - 1
        reduced_text = self.space.array(num_lms, self.place)
        last_rank = num_lms
        prev = None
        edges, num_seen = [0, num_lms], 0
        for starts, _ in self._induce(self._by_first_symbol(lms_starts[:-1]), 0):
            lms_idx = lms_ordinals.take(starts)
            lms_idx = lms_idx.compress(lms_idx > 0) - 1
            if not len(lms_idx):
                continue
            starts = lms_starts.take(lms_idx)
            lengths = lms_starts.take(lms_idx + 1) - starts + 1
            neighbours = _lag(starts, prev and prev[0], len(self.text))
            same_length = lengths == _lag(lengths, prev and prev[1], 0)
            ranks = last_rank - np.cumsum(
                self._compare(starts, neighbours, lengths * same_length) < lengths
            )
            reduced_text[lms_idx], last_rank, prev = (
                ranks,
                ranks[-1],
                (starts[-1], lengths[-1]),
            )
            splitters = ranks[(-num_seen - 1) % self.space.chunk :: self.space.chunk]
            edges = [*edges, *splitters, *splitters + 1]
            num_seen = num_seen + len(lms_idx)
        return reduced_text, np.unique(edges)

    def _by_first_symbol(self, starts: np.ndarray) -> Iterator[SuffixRun]:
        with closing(BucketQueue(self.space, len(self.edges))) as queue:
            for chunk in self.space.slices(len(starts)):
                order, symbols = _stable_argsort(self.text[starts[chunk]])
                self._push(queue, symbols, starts[chunk][order])
            for partition in reversed(range(len(self.edges))):
                for (chunk_starts,) in queue.drain(partition):
                    order, _ = _stable_argsort(self.text[chunk_starts])
                    yield SuffixRun(
                        chunk_starts[order[::-1]],
                        np.zeros(len(chunk_starts), self.length),
                    )

    def _induce(
        self, lms_runs: Iterator[SuffixRun], max_lcp: int
    ) -> Iterator[SuffixRun]:
        l_type_runs = self._scan(self._turned(lms_runs), max_lcp, rising=False)
        return self._scan(self._turned(l_type_runs), max_lcp, rising=True)

    def _turned(self, runs: Iterator[SuffixRun]) -> SuffixRun:
        """Materialise the runs and return them as a single run in reverse order."""
        starts = GrowingArray(self.space, self.place)
        lcp = GrowingArray(self.space, self.length)
        for run in runs:
            starts.append(run.starts)
            lcp.append(run.shared)
        lcp.append([0])
        return SuffixRun(starts.values[::-1], lcp.values[:0:-1])

    def _scan(
        self, seeds: SuffixRun, max_lcp: int, rising: bool
    ) -> Iterator[SuffixRun]:
        """Run one induction pass.

        If ``rising``, scan in descending order, induce the S-type suffixes and yield all suffixes.
        Otherwise, scan in ascending order and yield the L-type suffixes.
        """
        text = self.text
        partitions = range(len(self.edges) - 1)
        ascending = seeds.starts[::-1] if rising else seeds.starts
        bounds = [
            bisect_left(ascending, edge, key=text.item) for edge in self.edges.tolist()
        ]
        prev_start = None
        with closing(BucketQueue(self.space, len(self.edges))) as queue:
            if not rising:
                last_suffix = np.array([len(text) - 1], self.place)
                self._push(
                    queue, text[last_suffix], last_suffix, np.zeros(1, self.length)
                )
            for partition in reversed(partitions) if rising else partitions:
                low, high = self.edges[partition : partition + 2]
                num_seeds = bounds[partition + 1] - bounds[partition]
                offset = (
                    len(ascending) - bounds[partition + 1]
                    if rising
                    else bounds[partition]
                )
                seed_fields = [field[offset:] for field in seeds]
                seed_chunks = [
                    [field[chunk] for field in seed_fields]
                    for chunk in self.space.slices(num_seeds)
                ]
                chunks, skip_partition = (
                    chain(queue.drain(partition), seed_chunks),
                    None,
                )
                if high - low > 1:
                    chunks = self._arrange(
                        [*queue.drain(partition)], seed_chunks, low, high, rising
                    )
                    skip_partition = partition
                for starts, lcp in chunks:
                    if max_lcp:
                        unknown_idx, lcp = np.flatnonzero(lcp == 0), lcp.copy()
                        neighbours = _lag(starts, prev_start, len(text))[unknown_idx]
                        lcp[unknown_idx] = self._compare(
                            starts[unknown_idx], neighbours, max_lcp
                        )
                    prev_start = starts[-1]
                    self._push_predecessors(
                        queue, SuffixRun(starts, lcp), max_lcp, rising, skip_partition
                    )
                    output_idx = (
                        slice(None)
                        if rising
                        else np.flatnonzero(~self.rising.take(starts))
                    )
                    yield SuffixRun(starts[output_idx], lcp[output_idx])

    def _inducing(self, starts: np.ndarray, rising: bool) -> np.ndarray:
        """Return the indices of the suffixes whose predecessor has the type being induced."""
        return np.flatnonzero((self.rising.take(starts - 1) == rising) & (starts > 0))

    def _push_predecessors(
        self,
        queue: BucketQueue,
        run: SuffixRun,
        max_lcp: int,
        rising: bool,
        but: int | None,
    ) -> None:
        """Enqueue the predecessors induced by ``run``, skipping partition ``but``.

        The LCP of adjacent suffixes in a bucket is one, for their common first symbol, plus the
        minimum LCP over the range between their source suffixes.
        """
        sources = self._inducing(run.starts, rising)
        order, symbols = _stable_argsort(self.text.take(run.starts.take(sources) - 1))
        sources, lcp = sources[order], np.zeros(len(sources), self.length)
        if max_lcp:
            repeat_idx = np.flatnonzero(~run_start_mask(symbols))
            min_lcp = _range_minima(
                run.shared, sources[repeat_idx - 1] + 1, sources[repeat_idx] + 1
            )
            lcp[repeat_idx] = np.minimum(min_lcp + 1, max_lcp)
        self._push(queue, symbols, run.starts[sources] - 1, lcp, but=but)

    def _push(
        self,
        queue: BucketQueue,
        symbols: np.ndarray,
        *fields: np.ndarray,
        but: int | None = None,
    ) -> None:
        bounds = np.searchsorted(symbols, self.edges)
        for partition in np.flatnonzero(np.diff(bounds)).tolist():
            if partition != but:
                queue.push(
                    partition,
                    *(
                        field[bounds[partition] : bounds[partition + 1]]
                        for field in fields
                    ),
                )

    def _arrange(
        self, queued_chunks: list, seed_chunks: list, low: int, high: int, rising: bool
    ) -> list[SuffixRun]:
        """Sort a multi-symbol partition, including the suffixes it induces within its own range.

        Within each symbol's bucket, queued suffixes come first and seeds come last. The suffixes
        in between inherit the order of their successors, resolved by pointer doubling.
        """
        if not queued_chunks and not seed_chunks:
            return []
        frontier, lcp = (
            np.concatenate(field) for field in zip(*queued_chunks, *seed_chunks)
        )
        num_inputs = len(frontier)
        num_queued = sum(len(run[0]) for run in queued_chunks)
        starts = [frontier]
        successors = [np.arange(num_inputs)]
        offset = 0
        while len(frontier):
            sources = self._inducing(frontier, rising)
            symbols = self.text[frontier[sources] - 1]
            sources = sources[(symbols >= low) & (symbols < high)]
            successors.append(sources + offset)
            frontier, offset = frontier[sources] - 1, offset + len(frontier)
            starts.append(frontier)
        starts = np.concatenate(starts)
        successors = np.concatenate(successors)

        size = len(starts)
        symbols = self.text[starts].astype(np.int64)
        arrival_order = np.full(size, num_queued)
        arrival_order[:num_inputs] = np.arange(num_inputs) + (
            np.arange(num_inputs) >= num_queued
        )
        ranks = _ranks(
            (high - symbols if rising else symbols - low) * (size + 1) + arrival_order
        )
        while len(
            ties := np.flatnonzero(np.bincount(ranks)[ranks[num_inputs:]] > 1)
            + num_inputs
        ):
            refined_ranks = _ranks(ranks[ties] * size + ranks[successors[ties]])
            ranks[ties] += refined_ranks - _ranks(ranks[ties])
            successors[ties] = successors[successors[ties]]
        sorted_run = SuffixRun(np.empty_like(starts), np.zeros(size, self.length))
        sorted_run.starts[ranks], sorted_run.shared[ranks[:num_inputs]] = starts, lcp
        return [sorted_run]

    def _compare(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int
    ) -> np.ndarray:
        """Return the LCP of each suffix pair, up to ``limit``, comparing eight bytes at a time."""
        limit = np.minimum(limit, len(self.text) - np.maximum(left, right))
        lcp = np.zeros(len(left), self.place)
        symbol_bits = 8 * self.text.itemsize
        pending = np.flatnonzero(limit > 0)
        offset = np.intp(0)
        while len(pending):
            diff = (
                self.words[left[pending] + offset] ^ self.words[right[pending] + offset]
            )
            lcp[pending] = np.bitwise_count(
                ~diff & (diff - 1)
            ) // symbol_bits + self.place(offset)
            pending = pending.compress(diff == 0)
            offset = offset + 64 // symbol_bits
            pending = pending.compress(limit[pending] > offset)
        return np.minimum(lcp, np.maximum(limit, 0))


def _lag(values: np.ndarray, prev_value: int | None, default: int) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[0] = default if prev_value is None else prev_value
    return shifted


def _stable_argsort(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the permutation that stably sorts ``symbols``, and the sorted symbols."""
    if symbols.itemsize == 1:
        order = np.argsort(symbols, kind="stable")
        return order, symbols[order]
    index_bits = len(symbols).bit_length()
    keys = np.sort(symbols.astype(np.int64) << index_bits | np.arange(len(symbols)))
    return keys & (1 << index_bits) - 1, keys >> index_bits


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Return the rank of each key, defined as the number of strictly smaller keys."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.maximum.accumulate(
        np.arange(len(keys)) * run_start_mask(keys[order])
    )
    return ranks


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range, using a sparse table of power-of-two spans."""
    levels = np.frexp((ends - starts).astype(np.float32))[1] - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(len(table) - 1):
        half = 1 << level
        np.minimum(
            table[level, :-half], table[level, half:], out=table[level + 1, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << levels))
    )
