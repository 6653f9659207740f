"""Viterbi decoding of word labels with a constant penalty for switching labels."""

from __future__ import annotations

import numpy as np

from wellfield.llm.kernels.arrays import (
    run_start_mask,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from wellfield.llm.kernels.words import EncodedWords


def viterbi(
    scores: np.ndarray, words: EncodedWords, penalty: float, segment_size: int = 256
) -> np.ndarray:
    """Return the optimal label for each word, given one row of scores per vocabulary entry.

    Texts are split roughly every ``segment_size`` words, but only where splitting cannot change
    the result. All segments are then decoded in lockstep, one word per step, longest first.
    """
    split_points = _find_safe_split_points(scores, words, penalty)
    offsets = np.union1d(
        words.offsets, split_points[run_start_mask(split_points // segment_size)]
    )
    lengths = np.diff(offsets)
    starts = offsets[np.argsort(-lengths, kind="stable")]
    active_counts = (len(lengths) - np.cumsum(np.bincount(lengths))[:-1]).tolist()
    # Lay out the words in time-major order so that each step reads and writes one slice.
    bounds = lengths_to_offsets(np.array(active_counts, np.int64))
    step_ids = offsets_to_segment_ids(bounds)
    positions = starts[np.arange(bounds[-1]) - bounds[step_ids]] + step_ids
    ids = words.ids[positions]
    bounds = bounds.tolist()

    path_scores = np.zeros((len(starts), scores.shape[1]), np.float32)
    segment_ids = np.arange(len(starts))
    best_prev = np.empty(len(ids), np.intp)
    switched = np.empty((len(ids), scores.shape[1]), bool)
    for offset, count in zip(bounds, active_counts):
        step = slice(offset, offset + count)
        active_scores = path_scores[:count]
        active_scores -= active_scores[
            segment_ids[:count], active_scores.argmax(axis=1, out=best_prev[step])
        ][:, None]
        np.less(active_scores, -penalty, out=switched[step])
        np.maximum(active_scores, -penalty, out=active_scores)
        active_scores += scores.take(ids[step], axis=0)

    states = path_scores.argmax(axis=1)
    labels = np.empty(len(ids), np.intp)
    for offset, count in zip(bounds[-2::-1], active_counts[::-1]):
        step = slice(offset, offset + count)
        active_states = states[:count]
        labels[positions[step]] = active_states
        np.copyto(
            active_states,
            best_prev[step],
            where=switched[step][segment_ids[:count], active_states],
        )
    return labels


def _find_safe_split_points(
    scores: np.ndarray, words: EncodedWords, penalty: float
) -> np.ndarray:
    """Find positions where a text can be split without changing its optimal labelling.

    A split is safe inside a run of words with the same top label if that label's cumulative margin
    exceeds ``penalty`` on both sides. Decoded independently, both sides have that label at the
    split, so joining them incurs no penalty.
    """
    top_labels = scores.argmax(axis=1)[words.ids]
    margins = np.ptp(np.sort(scores)[:, -2:], axis=1)[words.ids]
    cum_margins = np.cumulative_sum(margins, dtype=np.float64, include_initial=True)
    run_offsets = np.append(
        np.flatnonzero(
            run_start_mask(top_labels, offsets_to_segment_ids(words.offsets))
        ),
        len(margins),
    )
    split_points = np.searchsorted(
        cum_margins, cum_margins[run_offsets[:-1]] + penalty, "right"
    ).clip(max=len(margins))
    return split_points[
        cum_margins[run_offsets[1:]] - cum_margins[split_points] > penalty
    ]
