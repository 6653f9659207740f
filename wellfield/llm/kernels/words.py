"""Tokenise texts into dictionary-encoded arrays of word IDs."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wellfield.llm.kernels.arrays import (
    to_binary_array,
    flatten_strings,
    hash_combine,
    run_start_mask,
    to_list_array,
    lengths_to_offsets,
    find_true_runs,
)

# Approximate amount of text a task processes at a time. A longer document is processed whole.
STEP_BYTES = 4 << 20

# Words are delimited by ASCII whitespace; terms are also delimited by ASCII punctuation.
WORD_REGEX = r"[^\x20\x09-\x0D]+"
TERM_REGEX = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_TERM_TRANSLATION_TABLE = bytes(
    byte if re.match(TERM_REGEX, chr(byte)) else 32 for byte in range(256)
).lower()

# Hashing is vectorised, eight bytes at a time, up to this length. Longer words are hashed singly.
_SHORT_WORD_BYTES = 48


class WordSpans(NamedTuple):
    """Word ``k`` is ``data[starts[k]:ends[k]]``; text ``i`` starts at word ``offsets[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        masks = np.uint64([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)])
        hashes = hash_combine(
            np.arange(_SHORT_WORD_BYTES + 1, dtype=np.uint64), 0
        ).take(lengths, mode="clip")
        hashes = hash_combine(
            hashes, uint64_view[self.starts] & masks.take(lengths, mode="clip")
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = uint64_view[self.starts[pending] + offset] & masks.take(
                remaining, mode="clip"
            )
            hashes[pending], pending = (
                hash_combine(hashes[pending], chunk),
                pending[remaining > 8],
            )
        for k in pending.tolist():
            hashes[k] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[k] : self.ends[k]]
            )
        return hashes


class EncodedWords(NamedTuple):
    """The words of text ``i`` are ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    def spellings(self) -> list[bytes]:
        return self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        """Return two rows of independent 64-bit word hashes, deterministic across tasks."""
        digests = b"".join(map(xxhash.xxh3_128_digest, self.spellings()))
        return np.frombuffer(digests, "<u8").reshape(-1, 2).T.take(self.ids, axis=1)

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Join the words selected by ``keep_mask`` into one space-separated string per text."""
        words = self.vocabulary.cast(pa.string()).take(self.ids[keep_mask])
        return pc.binary_join(
            to_list_array(lengths_to_offsets(keep_mask)[self.offsets], words), " "
        )


def find_word_spans(texts: pa.Array) -> WordSpans:
    """Return the byte spans of the words `split_words` produces, without building a vocabulary."""
    data, offsets = flatten_strings(texts)
    data = np.insert(data, np.append(offsets[1:], [len(data)] * 8), ord(" "))
    starts, ends = find_true_runs(
        (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
    )
    return WordSpans(
        data, starts, ends, np.searchsorted(starts, offsets + np.arange(len(offsets)))
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = tokens.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
    empty_idx = np.flatnonzero(ids == encoded.dictionary.index("").as_py())
    return EncodedWords(
        np.delete(ids, empty_idx),
        offsets - np.searchsorted(empty_idx, offsets),
        encoded.dictionary,
    )


def split_terms(texts: pa.Array) -> EncodedWords:
    """Split texts into terms, lowercasing ASCII letters only."""
    data, offsets = flatten_strings(texts)
    normalised = np.frombuffer(
        data.tobytes().translate(_TERM_TRANSLATION_TABLE), np.uint8
    )
    return split_words(to_binary_array(offsets, normalised).view(pa.string()))


def iter_batch_slices(values: pa.Array, max_bytes: int = STEP_BYTES) -> Iterator[slice]:
    """Yield evenly sized slices of a string column, each up to roughly ``max_bytes``."""
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy() + 16)
    total_bytes = max(offsets[-1], 1)
    batch_ids = offsets[:-1] * -(-total_bytes // max_bytes) // total_bytes
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(batch_ids)).tolist(), len(values)]
    ):
        yield slice(start, end)
