"""Remove duplicate word n-grams, found by iteratively doubling the length of repeated windows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wellfield.llm.blocks import (
    Block,
    Columns,
    process_messages,
    unpack_messages,
    write_blocks,
    message_schema,
    build_messages,
    get_senders,
)
from wellfield.llm.kernels.arrays import (
    hash_combine,
    covered,
    run_start_mask,
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_true_runs,
    window_start_mask,
)
from wellfield.llm.kernels.words import STEP_BYTES, EncodedWords, split_words
from wellfield.llm.staging import stage_dataframe, select_texts
from wellfield.sources.scratch import release_checkpoints

_OCCURRENCE_SCHEMA = message_schema("low", "name", "rank", "start")
_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, text string"


def remove_repeated_words(
    docs: DataFrame, window: int = 20, shortest: int = 5, block_bytes: int = STEP_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs earlier in the corpus.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the
    remaining words joined by single spaces). Occurrences are ordered by ``doc_id``, then by offset,
    and windows are matched against the original input. Null ids sort last and rows with the same
    id are taken in read order, so a duplicate row has its text removed. Null text is treated as
    empty, and a text with fewer than ``window`` words keeps all of them.

    A window can only repeat if both its halves do. Windows of at least ``shortest`` words are
    therefore counted first. Each later pass doubles the length (5, 10, 20) and counts only windows
    whose halves were both repeated, until it reaches ``window`` or no candidates remain. The last
    pass gives each window a fingerprint of at least 96 bits and finds its first occurrence.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    blocks = write_blocks(select_texts(docs), block_bytes=block_bytes)
    repeats = None
    for length in (
        length for length in _doubling_lengths(window) if shortest <= length < window
    ):
        previous_repeats = repeats
        repeats, n_repeated = blocks.census(
            partial(_hash_candidates, length), previous_repeats
        )
        release_checkpoints(previous_repeats)
        if not n_repeated:
            return blocks.visit(_keep_all, _RESULT_SCHEMA)

    local_occurrences = blocks.visit(
        partial(_emit_local_first_occurrences, window), _OCCURRENCE_SCHEMA, repeats
    )
    messages = stage_dataframe(
        process_messages(
            local_occurrences,
            _resolve_global_first_occurrences,
            message_schema("first"),
        )
    )
    if repeats is not None:
        messages = messages.unionByName(repeats, allowMissingColumns=True)
    return blocks.visit(
        partial(_keep_first_occurrences, window), _RESULT_SCHEMA, messages
    )


def _doubling_lengths(window: int) -> Iterator[int]:
    """Yield lengths from 1 up to ``window``, each at most twice the previous one."""
    if window > 1:
        yield from _doubling_lengths(-(-window // 2))
    yield window


def _find_candidate_windows(
    block: Block, words: EncodedWords, length: int, lanes: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and ``lanes`` hashes of each window whose halves both repeat."""
    hashes = half_hashes = words.hashes()[:lanes]
    shift = 0
    for prev_length, next_length in pairwise(_doubling_lengths(length)):
        half_hashes = hashes
        shift = next_length - prev_length
        hashes = hash_combine(half_hashes, np.roll(half_hashes, -shift, axis=1))
    is_candidate = window_start_mask(words.offsets, length)
    if block.mail is not None and "low" in block.mail.column_names:
        is_repeated = block.counts(half_hashes[0]) > 1
        is_candidate &= is_repeated & np.roll(is_repeated, -shift)
    starts = np.flatnonzero(is_candidate)
    return starts, hashes[:, starts]


def _hash_candidates(length: int, block: Block) -> np.ndarray:
    _, (hashes,) = _find_candidate_windows(
        block, split_words(block.rows["text"]), length
    )
    return hashes


def _emit_local_first_occurrences(window: int, block: Block) -> Columns:
    """Emit the block's earliest occurrence of each candidate window to that window's hash bucket."""
    words = split_words(block.rows["text"])
    starts, (hashes, fingerprints) = _find_candidate_windows(
        block, words, window, lanes=2
    )
    slots = block.slots(hashes)
    ranks = block.ranks()[offsets_to_segment_ids(words.offsets)[starts]]
    earliest = _find_earliest_per_window(
        slots, fingerprints, np.argsort(ranks, kind="stable")
    )
    payload = {
        "low": slots[earliest],
        "name": fingerprints[earliest],
        "rank": ranks[earliest],
        "start": starts[earliest],
    }
    return build_messages(block.number, slots[earliest] >> 32, **payload)


def _resolve_global_first_occurrences(claims: pa.Table) -> Columns:
    """Build messages telling each block which of its occurrences are the first in the corpus."""
    block_ids = get_senders(claims, "start")
    corpus_order = np.lexsort((block_ids, unpack_messages(claims, "rank")))
    earliest = _find_earliest_per_window(
        unpack_messages(claims, "low"), unpack_messages(claims, "name"), corpus_order
    )
    return build_messages(
        0, block_ids[earliest], first=unpack_messages(claims, "start")[earliest]
    )


def _find_earliest_per_window(
    slots: np.ndarray, fingerprints: np.ndarray, corpus_order: np.ndarray
) -> np.ndarray:
    """Return the index of each distinct window's first occurrence in ``corpus_order``."""
    order = corpus_order[np.lexsort((slots[corpus_order], fingerprints[corpus_order]))]
    return np.sort(order[run_start_mask(slots[order], fingerprints[order])])


def _keep_first_occurrences(window: int, block: Block) -> Columns:
    words = split_words(block.rows["text"])
    is_duplicate = np.zeros(len(words.ids), bool)
    is_duplicate[_find_candidate_windows(block, words, window)[0]] = True
    is_duplicate[unpack_messages(block.mail, "first")] = False
    starts, ends = find_true_runs(is_duplicate)
    return _build_result(
        block, words, covered(len(is_duplicate), starts, ends + window - 1)
    )


def _keep_all(block: Block) -> Columns:
    words = split_words(block.rows["text"])
    return _build_result(block, words, np.zeros(len(words.ids), bool))


def _build_result(block: Block, words: EncodedWords, is_removed: np.ndarray) -> Columns:
    return {
        "doc_id": block.rows["doc_id"],
        "n_words": np.diff(words.offsets),
        "n_removed": np.diff(lengths_to_offsets(is_removed)[words.offsets]),
        "text": words.joined(~is_removed),
    }
