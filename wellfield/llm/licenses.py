"""Detect license notices by aligning texts against templates with the patience diff algorithm."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import col

from wellfield.llm.kernels.arrays import covered
from wellfield.llm.kernels.words import TERM_REGEX, split_terms
from wellfield.llm.license_notices import NOTICES
from wellfield.llm.staging import make_text_udf

# Maximum span of a match in words, as a multiple of the template length.
_MAX_SPAN_RATIO = 2

# Matches with fewer aligned words than this must include the full license name and version.
_MIN_WORDS = 10

# Words in short license statements that do not identify a specific license.
_BOILERPLATE_WORDS = frozenset(
    """a an and dedication distributed domain into is licensed of released software terms the this
    under universal v version work""".split()
)

_MATCHES_SCHEMA = (
    "array<struct<license: string, coverage: double, start: int, end: int>>"
)

PositionPairs = list[tuple[int, int]]


class _Template(NamedTuple):
    """A notice template as word IDs, with the positions of the words that identify its license."""

    license: str
    words: list[int]
    naming: set[int]


class _Match(NamedTuple):
    """A template match spanning word positions ``first`` to ``last`` (inclusive) of a text."""

    merit: int
    coverage: float
    license: str
    first: int
    last: int


def detect_licenses(
    text_col: str,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    min_coverage: float = 0.8,
) -> Column:
    """Return an array column of the license notices in each text, in order of appearance.

    Each match has a ``license``, a ``coverage`` (the fraction of template words matched in order),
    and ``start`` and exclusive ``end`` offsets in code points. Words are alphanumeric runs, so
    case, punctuation, comment markers and line breaks are ignored. A match must reach
    ``min_coverage`` and, if fewer than ten words align, include the full license name and version.
    Overlaps are resolved by keeping the matches with the highest total score (aligned words minus
    missing words). Null and empty texts have no matches.
    """
    license_ids = [
        license_id for license_id, variants in notices.items() for _ in variants
    ]
    words = split_terms(
        pa.array([v for variants in notices.values() for v in variants], "string")
    )
    template_word_ids = [
        ids.tolist() for ids in np.split(words.ids, words.offsets[1:-1])
    ]
    templates = [
        _Template(
            license_id,
            word_ids,
            _find_name_positions(words.vocabulary.take(word_ids).to_pylist()),
        )
        for license_id, word_ids in zip(license_ids, template_word_ids)
        if word_ids
    ]
    scan_udf = make_text_udf(
        lambda texts: _scan(texts, words.vocabulary, templates, min_coverage),
        _MATCHES_SCHEMA,
    )
    return scan_udf(col(text_col).cast("string"))


def align(text: Sequence, template: Sequence) -> PositionPairs:
    """Return the (text, template) positions of matching words, increasing in both sequences.

    Words that occur exactly once in each sequence are anchors, and their longest increasing
    subsequence is kept. The gaps between anchors are aligned in the same way, since repeated words
    may be unique within a gap. A gap's common prefix and suffix are matched directly.
    """
    pairs: PositionPairs = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        # The text boundaries are arbitrary, so only extend matches from an anchor.
        while a and a < a_end and b < b_end and text[a] == template[b]:
            pairs.append((a, b))
            a, b = a + 1, b + 1
        while (
            len(text) > a_end > a
            and b_end > b
            and text[a_end - 1] == template[b_end - 1]
        ):
            a_end, b_end = a_end - 1, b_end - 1
            pairs.append((a_end, b_end))
        anchors = _longest_increasing_subsequence(
            _find_anchors(text[a:a_end], template[b:b_end])
        )
        anchors = [(a + i, b + j) for i, j in anchors]
        for i, j in anchors and [*anchors, (a_end, b_end)]:
            if a < i and b < j:
                gaps.append((a, i, b, j))
            a, b = i + 1, j + 1
        pairs += anchors
    return sorted(pairs)


def _find_anchors(text: Sequence, template: Sequence) -> PositionPairs:
    text_counts = Counter(text)
    template_counts = Counter(template)
    positions = {
        word: pos for pos, word in enumerate(template) if template_counts[word] == 1
    }
    unique_words = {word for word in positions if text_counts[word] == 1}
    return [
        (pos, positions[word]) for pos, word in enumerate(text) if word in unique_words
    ]


def _longest_increasing_subsequence(anchors: PositionPairs) -> PositionPairs:
    """Return the longest subsequence of anchors in template order, using patience sorting."""
    pile_tops: list[tuple] = []
    for anchor in anchors:
        pile = bisect_left(pile_tops, anchor[1], key=lambda top: top[0][1])
        pile_tops[pile : pile + 1] = [(anchor, pile_tops[pile - 1] if pile else None)]
    subsequence = []
    backpointer = pile_tops[-1] if pile_tops else None
    while backpointer:
        anchor, backpointer = backpointer
        subsequence.append(anchor)
    return subsequence[::-1]


def _find_name_positions(words: list[str]) -> set[int]:
    # Without "licensed", the word "license" is needed to distinguish MIT License from MIT Press.
    stopwords = (
        _BOILERPLATE_WORDS | {"license"} if "licensed" in words else _BOILERPLATE_WORDS
    )
    return {pos for pos, word in enumerate(words) if word not in stopwords}


def _matches_license_name(pairs: PositionPairs, name_positions: set[int]) -> bool:
    """Check that all name words align, with no insertion (e.g. "Lesser") between adjacent ones."""
    aligned = {j: i for i, j in pairs if j in name_positions}
    return len(aligned) == len(name_positions) and all(
        aligned.get(j + 1, i + 1) == i + 1 for j, i in aligned.items()
    )


def _scan(
    texts: pa.Array,
    vocabulary: pa.Array,
    templates: list[_Template],
    min_coverage: float,
) -> pa.Array:
    words = split_terms(texts)
    word_ids = (
        pc.index_in(words.vocabulary, vocabulary).fill_null(-1).to_numpy()[words.ids]
    )
    in_vocab_positions = np.flatnonzero(word_ids >= 0)
    in_vocab_ids = word_ids[in_vocab_positions]
    matches_by_row = defaultdict(set)
    for license_id, template, name_positions in templates:
        size = len(template)
        min_aligned = max(math.ceil(min_coverage * size - 1e-9), 1)
        in_template = np.bincount(template, minlength=len(vocabulary)) > 0
        positions = in_vocab_positions[in_template[in_vocab_ids]]
        for row, pairs in _find_alignments(
            word_ids, words.offsets, positions, template, min_aligned
        ):
            if len(pairs) < min(size, _MIN_WORDS) and not _matches_license_name(
                pairs, name_positions
            ):
                continue
            first, last = (
                pair[0] - words.offsets[row] for pair in (pairs[0], pairs[-1])
            )
            matches_by_row[row].add(
                _Match(
                    2 * len(pairs) - size, len(pairs) / size, license_id, first, last
                )
            )
    notices = [
        (
            _select_best_matches(matches_by_row[row], texts[row])
            if row in matches_by_row
            else []
        )
        for row in range(len(texts))
    ]
    return pa.array(notices)


def _find_alignments(
    word_ids: np.ndarray,
    offsets: np.ndarray,
    positions: np.ndarray,
    template: list,
    min_aligned: int,
) -> Iterator[tuple[int, PositionPairs]]:
    """Yield ``(row, pairs)`` for each candidate window that aligns at least ``min_aligned`` words.

    ``positions`` holds the occurrences of template words. Overlapping windows are all aligned,
    because one that starts at an unrelated word before a notice may truncate the notice.
    """
    size = len(template)
    starts = _filter_candidate_positions(
        word_ids, offsets, positions, template, min_aligned
    )
    rows = np.searchsorted(offsets, starts, "right") - 1
    for start, row in zip(starts.tolist(), rows.tolist()):
        # Also try a shorter window: consecutive notices repeat words, leaving no unique anchors.
        window = word_ids[
            start : min(start + _MAX_SPAN_RATIO * size, offsets[row + 1])
        ].tolist()
        pairs = max(align(window[:size], template), align(window, template), key=len)
        if len(pairs) >= min_aligned:
            yield row, [(start + i, j) for i, j in pairs]


def _filter_candidate_positions(
    word_ids: np.ndarray,
    offsets: np.ndarray,
    positions: np.ndarray,
    template: list,
    min_aligned: int,
) -> np.ndarray:
    """Return the start positions of windows with at least ``min_aligned`` template words.

    Each word's count is capped at its frequency in the template.
    """
    span = _MAX_SPAN_RATIO * len(template)
    ends = positions[min_aligned - 1 :]
    dense_starts = np.flatnonzero(ends - positions[: len(ends)] < span)
    positions = positions[
        covered(len(positions), dense_starts, dense_starts + min_aligned)
    ]

    # An occurrence counts toward each window containing it, unless earlier ones reach the cap.
    by_word = positions[np.argsort(word_ids[positions], kind="stable")]
    sorted_ids = word_ids[by_word]
    lag_indices = np.arange(len(sorted_ids)) - np.bincount(template)[sorted_ids]
    lag_positions = np.where(
        lag_indices >= np.searchsorted(sorted_ids, sorted_ids),
        by_word[lag_indices.clip(0)],
        -1,
    )
    text_starts = offsets[np.searchsorted(offsets, by_word, "right") - 1]
    min_starts = np.sort(
        np.maximum(np.maximum(lag_positions, by_word - span) + 1, text_starts)
    )
    return positions[
        np.searchsorted(min_starts, positions, "right") - np.arange(len(positions))
        >= min_aligned
    ]


def _select_best_matches(matches: set[_Match], text: pa.Scalar) -> list[dict]:
    """Select non-overlapping matches using weighted interval scheduling.

    Maximizing the total score prevents a match from absorbing words of an adjacent notice.
    """
    sorted_matches = sorted(matches, key=lambda match: (match.last, match))
    ends = [match.last for match in sorted_matches]
    # best[i] is the optimum over the first i matches. Break ties by coverage, then shorter spans.
    best: list[tuple] = [((0, 0.0, 0), None)]
    for match in sorted_matches:
        (weight, coverage, neg_span), backpointer = best[bisect_left(ends, match.first)]
        weight = weight + max(match.merit, 0)
        coverage = coverage + match.coverage
        score = weight, coverage, neg_span + match.first - match.last
        best.append((score, (match, backpointer)) if score >= best[-1][0] else best[-1])

    word_spans = [
        word.span()
        for word in re.finditer(TERM_REGEX, str(text.as_buffer(), "utf-8", "replace"))
    ]
    selected, backpointer = [], best[-1][1]
    while backpointer:
        match, backpointer = backpointer
        span = {"start": word_spans[match.first][0], "end": word_spans[match.last][1]}
        selected.append({"license": match.license, "coverage": match.coverage, **span})
    return selected[::-1]
