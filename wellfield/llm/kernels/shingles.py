"""Word shingle sets stored as sorted 64-bit hashes, with their signatures and intersections."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wellfield.llm.kernels.arrays import (
    flatten_strings,
    hash_combine,
    run_start_mask,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from wellfield.llm.kernels.words import find_word_spans

PARITY_WORDS = 16


class ShingleSets(NamedTuple):
    """A batch of shingle sets, where set ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    values: np.ndarray

    def each(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def digests(self) -> list[bytes]:
        return [xxhash.xxh3_128_digest(shingle_set) for shingle_set in self.each()]

    def half_keys(self, num_keys: int, hashes_per_key: int) -> np.ndarray:
        """Return ``num_keys`` independent keys per set, each hashing ``hashes_per_key`` MinHashes."""
        non_empty = np.flatnonzero(np.diff(self.offsets))
        keys = np.zeros((len(self.offsets) - 1, num_keys), np.uint64)
        seeds = hash_combine(
            np.arange(2 * num_keys * hashes_per_key, dtype=np.uint64), 1
        ).astype(np.uint32)
        hashes32 = self.values.astype(np.uint32)
        permuted = np.empty_like(hashes32)
        for i, (mask, factor) in enumerate(seeds.reshape(-1, 2)):
            np.multiply(
                np.bitwise_xor(hashes32, mask, out=permuted), factor | 1, out=permuted
            )
            minhashes = np.minimum.reduceat(permuted, self.offsets[non_empty])
            keys[non_empty, i // hashes_per_key] = hash_combine(
                keys[non_empty, i // hashes_per_key], minhashes
            )
        return keys

    def parities(self) -> np.ndarray:
        """Return a parity bitmap per set, in which each member flips one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the symmetric
        difference of their sets.
        """
        num_bits = 64 * PARITY_WORDS
        positions = offsets_to_segment_ids(self.offsets) * num_bits + (
            self.values % num_bits
        ).astype(np.int64)
        bitmaps = np.zeros((len(self.offsets) - 1) * PARITY_WORDS, np.int64)
        np.bitwise_xor.at(bitmaps, positions >> 6, 1 << (positions & 63))
        return bitmaps.reshape(-1, PARITY_WORDS)


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash the distinct ``width``-word shingles of each text. A shorter text forms one shingle."""
    words = find_word_spans(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that the single shingle of a short text does not run into the next.
    padded_hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], width), 0)
    shingle_hashes = padded_hashes
    for shift in range(1, width):
        shingle_hashes = hash_combine(shingle_hashes[:-1], padded_hashes[shift:])
    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = words.offsets[:-1] + width * np.arange(len(word_counts))
    shingles = ShingleSets(
        lengths_to_offsets(counts), shingle_hashes[concat_ranges(starts, counts)]
    )
    for shingle_set in shingles.each():
        shingle_set.sort()
    distinct = run_start_mask(shingles.values, offsets_to_segment_ids(shingles.offsets))
    return ShingleSets(
        lengths_to_offsets(distinct)[shingles.offsets], shingles.values[distinct]
    )


def deserialise_sets(column: pa.Array) -> ShingleSets:
    data, offsets = flatten_strings(column)
    return ShingleSets(offsets // 8, data.view(np.uint64))


def intersection_sizes(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the intersection size of each pair of serialised sets."""
    pairs = zip(deserialise_sets(left).each(), deserialise_sets(right).each())
    return pa.array(
        [len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs], pa.int64()
    )
