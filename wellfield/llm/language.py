"""Word-level language identification that segments mixed texts into single-language spans."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, lit, nullif, pmod, xxhash64

from wellfield.llm.kernels.arrays import (
    run_start_mask,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from wellfield.llm.kernels.viterbi import viterbi
from wellfield.llm.kernels.words import EncodedWords, split_words, iter_batch_slices
from wellfield.llm.staging import make_text_udf

UNDETERMINED = "und"

# The model is shipped to every task; these two limits cap its size at 128 MiB.
MAX_LANGUAGES = 256
_FEATURE_BITS = 17

# The first and last code points of the main Unicode ranges of each script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
}

_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_SMOOTHING = 0.1

# A language uses a script if at least this fraction of its words start with a letter from it.
_MIN_SCRIPT_SHARE = 0.02

# Maximum log-likelihood penalty per word, unless the word's script excludes the language.
_WORD_SCORE_CAP = 6.0
_EXCLUSION_PENALTY = 1000.0

_RESULT_SCHEMA = (
    "lang string, score double, spans array<struct<start: int, end: int, lang: string>>"
)


class LanguageModel(NamedTuple):
    """The log-probabilities of hashed character n-grams and the scripts used, per language."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray


def train_language_model(docs: DataFrame, per_language: int = 5000) -> LanguageModel:
    """Train on ``text`` and ``lang``, sampling about ``per_language`` documents per language.

    Languages with fewer documents use all of them. Rows with a null ``text`` or ``lang`` are
    ignored. Only counts for a fixed number of features per language are collected to the driver.
    """
    labelled_df = docs.filter("lang IS NOT NULL").selectExpr(
        "doc_id", "string(lang) AS lang", "text"
    )
    doc_counts = dict(labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    languages = sorted(doc_counts)
    counts = np.zeros((len(languages), _NUM_FEATURES + len(SCRIPT_RANGES) + 1))
    if languages:
        label = (array_position(lit(languages), col("lang")) - 1).cast("int")
        doc_count = lit([doc_counts[language] for language in languages])[label]
        feature_counts = (
            labelled_df.filter(
                pmod(xxhash64("doc_id", "text"), doc_count) < per_language
            )
            .select(label.alias("label"), expr("string(text) AS text"))
            .mapInArrow(_count_features, "label bigint, feature bigint, count double")
            .groupBy("label", "feature")
            .sum("count")
            .toArrow()
        )
        labels, features, sums = (
            column.to_numpy() for column in feature_counts.columns
        )
        counts[labels, features] = sums
    has_features = counts.any(axis=1)
    ngram_counts = counts[has_features, :_NUM_FEATURES]
    script_counts = counts[has_features, _NUM_FEATURES:]
    # Share one smoothing floor, or unseen n-grams would favour the language with the least text.
    totals = ngram_counts.sum(axis=1, keepdims=True)
    return LanguageModel(
        [
            language
            for language, is_trained in zip(languages, has_features)
            if is_trained
        ],
        np.log(ngram_counts / totals + _SMOOTHING / totals.max(initial=1)).astype(
            np.float32
        ),
        script_counts >= _MIN_SCRIPT_SHARE * script_counts.sum(axis=1, keepdims=True),
    )


def detect_language(
    text_col: str, model: LanguageModel, switch_penalty: float = 10.0
) -> Column:
    """Detect the language of ``text_col``, returning a struct of ``lang``, ``score`` and ``spans``.

    Each word's candidate languages are filtered by script and scored by character n-grams. The
    Viterbi algorithm then finds the best labelling of all words, where each language switch costs
    ``switch_penalty``. A span covers word indices ``start`` (inclusive) to ``end`` (exclusive).
    ``lang`` is the language with the most letters, and ``score`` is its share of the letters
    multiplied by the probability that the words assigned to it are in that language.

    Texts that are null or contain no letters return ``und`` with score 0 and no spans, as do all
    texts if the model is empty.
    """
    detect_udf = make_text_udf(
        lambda texts: _detect_language_batch(texts, model, switch_penalty),
        _RESULT_SCHEMA,
    )
    return detect_udf(col(text_col).cast("string"))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.3
) -> DataFrame:
    """Keep rows whose text has a detected language with a score of at least ``min_score``."""
    return docs.filter(
        nullif(detect_language("text", model)["score"], lit(0.0)) >= min_score
    )


class _WordFeatures(NamedTuple):
    """The letter count, script and offset into ``features`` for each vocabulary entry."""

    letters: np.ndarray
    scripts: np.ndarray
    offsets: np.ndarray
    features: np.ndarray


def _extract_features(words: EncodedWords) -> _WordFeatures:
    """Hash the n-grams of each run of letters, padded with a space on both sides.

    Positions without a valid n-gram get the sentinel value `_NUM_FEATURES`.
    """
    vocab_text = b"".join(b" " + word for word in words.spellings()).decode(
        errors="replace"
    )
    code_points = np.frombuffer(vocab_text.lower().encode("utf-32-le"), np.uint32)
    offsets = np.append(np.flatnonzero(code_points == ord(" ")), len(code_points))
    is_letter = np.strings.isalpha(code_points.view("U1"))
    letter_offsets = lengths_to_offsets(is_letter)[offsets]
    first_letters = np.append(code_points[is_letter], np.uint32(0))[letter_offsets[:-1]]
    scripts = np.full(len(first_letters), len(SCRIPT_RANGES))
    for script, ranges in enumerate(SCRIPT_RANGES.values()):
        for first, last in ranges:
            scripts[(first_letters >= first) & (first_letters <= last)] = script

    code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))
    next_is_letter = np.roll(is_letter, -1)
    ngram_masks = [
        is_letter,
        is_letter | next_is_letter,
        next_is_letter,
        next_is_letter & np.roll(is_letter, -2),
    ]
    hashes = np.zeros_like(code_points)
    features = np.empty((_MAX_NGRAM_LENGTH, len(code_points)), np.int32)
    for shift, is_valid in enumerate(ngram_masks):
        hashes = (hashes + np.roll(code_points, -shift)) * np.uint32(0x9E3779B1)
        features[shift] = np.where(
            is_valid, hashes >> (32 - _FEATURE_BITS), _NUM_FEATURES
        )
    return _WordFeatures(np.diff(letter_offsets), scripts, offsets, features)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one partition's counts per label: n-gram counts followed by word counts per script."""
    totals: dict[int, np.ndarray] = {}
    for rows in (
        batch[batch_slice]
        for batch in batches
        for batch_slice in iter_batch_slices(batch["text"])
    ):
        for label in pc.unique(rows["label"]).to_pylist():
            words = split_words(rows["text"].filter(pc.equal(rows["label"], label)))
            word_features = _extract_features(words)
            word_counts = np.bincount(words.ids, minlength=len(words.vocabulary)) * (
                word_features.letters > 0
            )
            weights = np.repeat(word_counts, np.diff(word_features.offsets))
            ngram_counts = sum(
                np.bincount(row, weights, _NUM_FEATURES + 1)
                for row in word_features.features
            )
            script_counts = np.bincount(
                word_features.scripts, word_counts, len(SCRIPT_RANGES) + 1
            )
            totals[label] = totals.get(label, 0.0) + np.append(
                ngram_counts[:-1], script_counts
            )
    for label, counts in totals.items():
        feature_ids = np.flatnonzero(counts)
        columns = [np.full(len(feature_ids), label), feature_ids, counts[feature_ids]]
        yield pa.record_batch(columns, names=["label", "feature", "count"])


def _score_words(word_features: _WordFeatures, model: LanguageModel) -> np.ndarray:
    """Return each vocabulary entry's log-likelihood per language, relative to its best language."""
    scores = np.empty((len(word_features.letters), len(model.languages)), np.float32)
    for lang_id, weights in enumerate(model.log_probabilities):
        weights = np.append(weights / _MAX_NGRAM_LENGTH, np.float32(0))
        position_scores = sum(weights[row] for row in word_features.features)
        scores[:, lang_id] = np.add.reduceat(
            position_scores, word_features.offsets[:-1]
        )
    is_candidate = (model.uses_script | ~model.uses_script.any(axis=0)).T[
        word_features.scripts
    ]
    is_candidate[word_features.letters == 0] = True
    scores -= scores.max(axis=1, keepdims=True, where=is_candidate, initial=-np.inf)
    return np.where(
        is_candidate,
        np.maximum(scores, -_WORD_SCORE_CAP),
        np.float32(-_EXCLUSION_PENALTY),
    )


def _detect_language_batch(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> pa.Array:
    if not model.languages:
        return pa.array(
            [{"lang": UNDETERMINED, "score": 0.0, "spans": []}] * len(texts)
        )
    words = split_words(texts)
    word_features = _extract_features(words)
    scores = _score_words(word_features, model)
    labels = viterbi(scores, words, switch_penalty)
    text_ids = offsets_to_segment_ids(words.offsets)

    num_texts = len(texts)
    num_langs = len(model.languages)
    letter_counts = np.bincount(
        text_ids * num_langs + labels,
        word_features.letters[words.ids],
        num_texts * num_langs,
    )
    letter_counts = letter_counts.reshape(num_texts, num_langs)
    top_lang = letter_counts.argmax(axis=1)
    total_letters = letter_counts.sum(axis=1)
    is_top_lang = labels == top_lang[text_ids]
    top_text_ids = text_ids[is_top_lang]
    top_word_ids = words.ids[is_top_lang]
    log_likelihoods = np.array(
        [
            np.bincount(top_text_ids, lang_scores[top_word_ids], num_texts)
            for lang_scores in scores.T
        ]
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    probability = likelihoods[top_lang, np.arange(num_texts)] / likelihoods.sum(axis=0)

    lang_codes = pa.array([*model.languages, UNDETERMINED])
    starts = np.flatnonzero(run_start_mask(text_ids, labels))
    has_letters = total_letters[text_ids[starts]] > 0
    starts, ends = (
        starts[has_letters],
        np.append(starts, len(text_ids))[1:][has_letters],
    )
    text_starts = words.offsets[text_ids[starts]]
    span_fields = [
        starts - text_starts,
        ends - text_starts,
        lang_codes.take(labels[starts]),
    ]
    spans = pa.StructArray.from_arrays(span_fields, ["start", "end", "lang"])
    columns = [
        lang_codes.take(np.where(total_letters > 0, top_lang, num_langs)),
        letter_counts.max(axis=1) / np.maximum(total_letters, 1) * probability,
        to_list_array(np.searchsorted(starts, words.offsets), spans),
    ]
    return pa.StructArray.from_arrays(columns, ["lang", "score", "spans"])
