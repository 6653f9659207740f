"""The array code that runs inside tasks, against brute force on generated input."""

import os
import random
import tracemalloc
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import generate_text
from wellfield.llm.kernels import pfor
from wellfield.llm.kernels.fm_index import FMIndex
from wellfield.llm.kernels.induced_sort import sorted_suffixes
from wellfield.llm.kernels.shingles import ShingleSets, build_shingle_sets
from wellfield.llm.kernels.viterbi import viterbi
from wellfield.llm.kernels.words import (
    EncodedWords,
    split_terms,
    split_words,
    iter_batch_slices,
)
from wellfield.llm.kernels.workspace import Workspace
from wellfield.llm.near_copies import LSHConfig

hypothesis_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)
edge_case_text = st.none() | st.text("aB 1,\t\n\x0b\x1f\x85é😀", max_size=30)
text_lists = st.lists(edge_case_text, min_size=1, max_size=6)
periodic_text = st.builds(str.__mul__, st.text("abc", max_size=9), st.integers(1, 30))


def build_sorted_suffixes(data: bytes, cap: int, space: Workspace):
    text = space.array(len(data), np.uint8)
    text[:] = np.frombuffer(data, np.uint8)
    return sorted_suffixes(text, cap, space)


@hypothesis_settings
@given(text_lists)
def test_words_and_terms(some):
    column = pa.array(["skipped", *some])[1:]
    for split, plain in (
        (split_words, brute_force.words),
        (split_terms, brute_force.terms),
    ):
        words = split(column)
        spelled = words.vocabulary.take(words.ids).to_pylist()
        assert [spelled[a:b] for a, b in pairwise(words.offsets)] == [*map(plain, some)]
    assert [
        text for step in iter_batch_slices(column, 40) for text in some[step]
    ] == some
    sizes = [len(brute_force.shingles(text, 2)) for text in some]
    assert np.diff(build_shingle_sets(column, 2).offsets).tolist() == sizes


@hypothesis_settings
@given(
    st.binary(max_size=80)
    | st.lists(periodic_text, max_size=5).map(lambda x: "".join(x).encode()),
    st.sampled_from([1, 5, 100, 300]),
    st.sampled_from([64, 30_000, 1 << 24]),
)
def test_induced_sorting(data, cap, memory):
    order = sorted(range(len(data)), key=lambda start: data[start:], reverse=True)
    before = [len(data), *order]
    prefixes = (os.path.commonprefix([data[a:], data[b:]]) for a, b in pairwise(before))
    shared = [min(len(prefix), cap) for prefix in prefixes]
    runs = build_sorted_suffixes(data, cap, Workspace(memory))
    assert [pair for run in runs for pair in zip(*run)] == [*zip(order, shared)]


def test_induced_sorting_spills_to_stay_within_its_memory():
    data = generate_text(random.Random(1), 40_000).encode()
    memory = 2 << 20
    peaks, digests = [], []
    for budget in (memory, 1 << 30):
        tracemalloc.start()
        digests.append([0, 0])
        for run in build_sorted_suffixes(data, 100, Workspace(budget)):
            digests[-1] = [
                zlib.crc32(part.tobytes(), crc) for part, crc in zip(run, digests[-1])
            ]
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert digests[0] == digests[1]
    assert peaks[0] < memory < peaks[1] / 4


@hypothesis_settings
@given(
    st.lists(st.integers(1, 5), max_size=150),
    st.lists(st.integers(1, 5), min_size=1, max_size=4),
)
def test_fm_index_locates_every_occurrence(text, phrase):
    index = FMIndex(np.array(text, np.int64), sample_rate=7)
    symbols = np.array([s if s in text else -1 for s in phrase])
    size = np.array([len(phrase)])
    (first,), (count,) = index.search(symbols, size, size)
    places = [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == places


@hypothesis_settings
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**32 - 1), min_size=1, max_size=40),
    st.integers(1, 12),
    st.sampled_from([0, 50, 96, 100]),
)
def test_patched_blocks_round_trip(values, times, percentile):
    values = values * times
    data, starts = pfor.encode(np.array(values, np.uint32), percentile)
    assert pfor.decode(data, starts)[: len(values)].tolist() == values
    last = values[(len(starts) - 1) * pfor.BLOCK_SIZE :]
    assert pfor.decode(data, starts[-1:])[: len(last)].tolist() == last


def test_an_outlier_does_not_widen_its_block():
    values = np.arange(128, dtype=np.uint32) % 8 + 1_000_000
    values[5] += 60_000
    data, _ = pfor.encode(values, 96)
    header = (1_000_000).to_bytes(4, "little") + bytes([3, 1, 2])
    assert data[:7].tobytes() == header and len(data) == 7 + 3 * 16 + 3


@hypothesis_settings
@given(st.lists(st.integers(0, 5), min_size=1, max_size=4), st.integers(0, 99))
def test_viterbi_finds_the_best_labelling(lengths, seed):
    offsets = np.cumsum([0, *lengths])
    scores = (
        np.random.default_rng(seed).integers(-6, 1, (offsets[-1], 3)).astype(np.float32)
    )
    labels = viterbi(scores, EncodedWords(np.arange(offsets[-1]), offsets, None), 3)
    for start, end in pairwise(offsets):

        def total(path):
            switches = sum(a != b for a, b in pairwise(path))
            return (
                sum(scores[start + i, label] for i, label in enumerate(path))
                - 3 * switches
            )

        assert total(labels[start:end]) == max(
            map(total, product(range(3), repeat=end - start))
        )


@hypothesis_settings
@given(
    st.lists(st.integers(0, 200), min_size=1, max_size=3),
    st.integers(1, 9),
    st.integers(0, 99),
)
def test_cutting_long_texts_costs_their_labelling_nothing(lengths, piece, seed):
    rng = np.random.default_rng(seed)
    offsets = np.cumsum([0, *lengths])
    penalty = seed % 8
    places = np.arange(offsets[-1])
    scores = rng.integers(-6, 1, (len(places), 3)).astype(np.float32)
    scores[places, places // 17 % 3] += 3
    labels = viterbi(scores, EncodedWords(places, offsets, None), penalty, piece)
    for text in (places[start:end] for start, end in pairwise(offsets)):
        best = np.zeros(3)
        for row in scores[text]:
            best = np.maximum(best, best.max() - penalty) + row
        switches = np.count_nonzero(np.diff(labels[text]))
        assert scores[text, labels[text]].sum() - penalty * switches == best.max()


def test_tensored_keys_collide_as_often_as_predicted():
    pairs, banding = 4000, LSHConfig(tensors=1)
    values = np.random.default_rng(1).integers(0, 2**64, (pairs, 40), np.uint64)
    a, b = (
        ShingleSets(np.arange(pairs + 1) * 35, part.ravel()).half_keys(
            10, banding.minhashes
        )
        for part in (values[:, :35], values[:, 5:])
    )
    met = (a == b).reshape(pairs, 2, 5).any(axis=2).all(axis=1)
    assert abs(1 - met.mean() - banding.miss_probability(0.75)) < 0.01
    assert LSHConfig().miss_probability(0.75) < 2e-6
