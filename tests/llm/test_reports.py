"""Test the reports against brute-force results on realistic documents."""

import os
import zlib
from array import array
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.corpus import assert_same_rows
from wellfield.llm import reports


def read_rows(folder, name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    ]


@pytest.fixture(scope="module")
def folder(sample):
    return sample.folder


@pytest.fixture(scope="module")
def stored(folder):
    return read_rows(folder, "documents")


def test_credential_report(spark, folder, stored):
    expected = []
    for doc_id, text, *_ in stored:
        spans = brute_force.find_strong_credentials(text)
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append((doc_id, *counts, sha256(formatted_spans), formatted_spans))
    assert any(row[-1] for row in expected)
    assert_same_rows(
        reports.credential_report(spark, folder).drop("n_linked"), expected
    )


def test_repeated_word_report(spark, folder, stored):
    expected = [
        (*row[:-1], sha256(row[-1]))
        for row in brute_force.deduplicate_words(stored, 20)
    ]
    assert_same_rows(reports.repeated_word_report(spark, folder), expected)


def test_near_duplicate_report(spark, folder, stored):
    assert_same_rows(
        reports.near_copy_report(spark, folder),
        brute_force.find_near_duplicates(stored),
    )


def test_language_report_accuracy_on_held_out_documents(spark, folder, stored):
    true_labels = {doc[0]: doc[2] for doc in stored}
    rows = reports.language_report(spark, folder).collect()
    assert len(rows) == len(stored) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_source_mix_report(spark, folder, stored):
    source_sizes = Counter()
    sampled_counts = Counter()
    for _, text, _, source, _ in stored:
        source_sizes[source] += len(brute_force.words(text))
    targets = brute_force.compute_mix_targets(source_sizes)
    rows = reports.source_mix_report(spark, folder).collect()
    assert len(rows) == len(stored)
    for row in rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_counts[row.source] += row.taken
    assert sampled_counts == pytest.approx(targets, abs=0.51)


def test_license_report(spark, folder, stored):
    notices = {
        "Apache-2.0": "licensed under the apache license version 2 0",
        "CC-BY-NC-4.0": "licensed under cc by nc 4 0",
        "GPL-3.0": "licensed under the gnu general public license version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "released under the mit license",
    }
    rows_by_id = {
        row.doc_id: row for row in reports.license_report(spark, folder).collect()
    }
    assert {row.license for row in rows_by_id.values()} == {None, *notices}
    for doc_id, text, *_ in stored:
        normalised = " ".join(brute_force.terms(text))
        assert all(
            name in rows_by_id[doc_id].notices
            for name, notice in notices.items()
            if notice in normalised
        )
        assert (
            rows_by_id[doc_id].license is None
            or "licens" in normalised
            or "reserved" in normalised
        )


def test_token_report(spark, folder, stored):
    tokenizer_path = Path(os.environ["TOKENIZER_DIR"], reports.DEFAULT_TOKENIZER)
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    expected, offset = [], 0
    for doc_id, text, *_ in sorted(stored):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, offset, len(ids), zlib.crc32(array("I", ids))))
        offset += len(ids)
    assert_same_rows(reports.token_report(spark, folder), expected)


def test_contamination_report(spark, folder, stored):
    rows = brute_force.compute_contamination(stored, read_rows(folder, "benchmark"))
    expected = [
        (*counts, len(ids), sha256(",".join(ids)), is_contaminated)
        for *counts, ids, is_contaminated in rows
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(reports.contamination_report(spark, folder), expected)


def test_exact_duplicate_report(spark, folder, stored):
    assert_same_rows(
        reports.exact_duplicate_report(spark, folder),
        brute_force.find_exact_duplicates(stored),
    )


def test_repeated_byte_report(spark, folder, stored):
    expected = [
        (*row[:-1], sha256(row[-1]))
        for row in brute_force.deduplicate_bytes(stored, 100)
    ]
    assert_same_rows(reports.repeated_byte_report(spark, folder), expected)
