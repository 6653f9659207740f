"""Edge-case tests for credential, license, language and benchmark contamination detection."""

import random

import pytest
from pyspark.sql.functions import lit

from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    SYLLABLES,
    assert_same_rows,
    frame,
    generate_text,
)
from wellfield.llm import decontamination
from wellfield.llm.credentials import scan_credentials
from wellfield.llm.language import (
    filter_by_language_score,
    detect_language,
    train_language_model,
)
from wellfield.llm.license_notices import NOTICES
from wellfield.llm.licenses import align, detect_licenses

# All credentials and URLs in this file are fake test values.
ACCESS = "AKIA" + "EXAMPLE0" * 2
OPAQUE = "Made/Up+" * 4 + "Secret12"
URL = "https://db.invalid/x"


def test_strong_credentials_match_brute_force_scan(spark, docs):
    rng = random.Random(4)
    fragments = [
        "Token",
        "api_key",
        "paſsword",
        "=",
        ": ",
        "'",
        " ",
        "\n\n",
        "😀",
        "abcde",
    ]
    fragments += ["AKIA", ACCESS, "0123456789ab", "secret=x"]
    rows = docs + [(i % 150, "".join(rng.choices(fragments, k=25))) for i in range(200)]
    strong_spans_expr = "filter(spans, s -> s.kind IN ('assign', 'access', 'hex'))"
    formatted_spans_expr = (
        f"transform({strong_spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end))"
    )
    reference_spans = [
        (row[0], brute_force.find_strong_credentials(row[1])) for row in rows
    ]
    expected = [
        (doc_id, ["%s:%d:%d" % span for span in spans])
        for doc_id, spans in reference_spans
    ]
    assert_same_rows(
        scan_credentials(frame(spark, rows)).selectExpr("doc_id", formatted_spans_expr),
        expected,
    )


def test_weak_credentials_require_nearby_counterpart_in_same_scope(spark, capsys):
    cases = {
        f"user=alice {URL}": [],
        f"{OPAQUE} pwd=1234": [],
        f"{ACCESS}\n{OPAQUE}": [("access", ["secret"]), ("opaque", ["identifier"])],
        f"{ACCESS}\n \n{OPAQUE}": [("access", [])],
        "[a]\nuser=alice\n[b]\npwd=1234": [],
        f"{URL}{' ' * 200}pwd=1234": [
            ("endpoint", ["secret"]),
            ("phrase", ["endpoint"]),
        ],
        f"{URL}{' ' * 201}pwd=1234": [],
        f"password=hunter2 {URL} login: bob": [
            ("assign", ["endpoint", "identifier"]),
            ("endpoint", ["secret"]),
            ("account", ["secret"]),
        ],
    }
    result_df = scan_credentials(frame(spark, list(enumerate(cases))))
    spans = [
        [(s.kind, s.linked_to) for s in row.spans]
        for row in sorted(result_df.collect())
    ]
    assert spans == list(cases.values())
    result_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_detects_unlabelled_secrets_of_any_length_or_with_leading_slash(spark):
    # These keys and session tokens are fake test values.
    secrets = [(OPAQUE * 3)[:89], OPAQUE * 10 + "==", OPAQUE * 5000]
    secrets += [f"/{OPAQUE[1:]}", f"//{OPAQUE[2:]}"]
    cases = {
        f"{ACCESS} {secret}": [
            ("access", 0, 20, ["secret"]),
            ("opaque", 21, 21 + len(secret), ["identifier"]),
        ]
        for secret in secrets
    }
    cases |= {
        benign_text: []
        for benign_text in (*secrets, f"s3://{OPAQUE}", f"https://{OPAQUE}")
    }
    result_df = scan_credentials(frame(spark, list(enumerate(cases))))
    spans = [row.spans for row in sorted(result_df.collect())]
    assert [len(row) for row in spans] == [len(row) for row in cases.values()]
    assert spans == list(cases.values())


def test_alignment_anchors_on_unique_words_and_recurses():
    text = "x the cat y the dog z the end".split()
    template = "the cat the dog end the".split()
    assert align(text, template) == [(1, 0), (2, 1), (4, 2), (5, 3), (8, 4)]
    assert align(list("dabc"), list("abcd")) == [(1, 0), (2, 1), (3, 2)]
    assert align([], template) == align(list("aa"), list("aa")) == []


def test_detects_license_notices(spark, docs):
    rng = random.Random(5)
    mit_notice = NOTICES["MIT"][-1]
    reworded = (
        mit_notice.replace("\n", "\n// ").replace("free of charge", "gratis").upper()
    )
    cases = {
        f"😀 {generate_text(rng, 3000)}\n{reworded}\n{generate_text(rng, 9)}": ["MIT"],
        NOTICES["BSD-3-Clause"][-1]: ["BSD-3-Clause"],
        NOTICES["BSD-2-Clause"][-1]: ["BSD-2-Clause"],
        f"{NOTICES['GPL-2.0'][-1]} {NOTICES['LGPL-3.0'][-1]}": ["GPL-2.0", "LGPL-3.0"],
        "é, Licensed under CC BY-NC 4.0. Licensed under CC BY 4.0": [
            "CC-BY-NC-4.0",
            "CC-BY-4.0",
        ],
        "All rights reserved. " * 3: ["LicenseRef-All-Rights-Reserved"] * 3,
        "Released under the proprietary license": [],
        "under the license " * 100_000: [],
        " ".join(rng.sample(mit_notice.split(), 80)): [],
    }
    rows = [(2000 + i, text) for i, text in enumerate(cases)] + docs
    notices_by_text = dict(
        frame(spark, rows).select("text", detect_licenses("text")).collect()
    )
    assert all(
        [notice.license for notice in notices_by_text[text]] == cases.get(text, [])
        for text in notices_by_text
    )
    text = next(iter(cases))
    (notice,) = notices_by_text[text]
    assert (
        text[notice.start : notice.end] == reworded[:-1] and 0.9 < notice.coverage < 1
    )


def test_short_notices_match_fuzzily_but_require_exact_name_and_version(spark):
    apache_notice = "Released under the Apache License, Version 2.0"
    cases = {
        apache_notice: [("Apache-2.0", 7 / 8)],
        "Licensed under the Apache License 2.0": [("Apache-2.0", 7 / 8)],
        "Distributed under the MIT License": [("MIT", 4 / 5)],
        "Licensed under the MIT Licence": [("MIT", 4 / 5)],
        "Released under CC BY-NC 4.0": [("CC-BY-NC-4.0", 6 / 7)],
        "Released under the GNU Lesser General Public License 2.1": [
            ("LGPL-2.1", 9 / 11)
        ],
        "CC0 1.0 Public Domain Dedication": [("CC0-1.0", 6 / 7)],
        f"Licensed under the MIT License. {apache_notice}": [
            ("MIT", 1),
            ("Apache-2.0", 7 / 8),
        ],
        "Licensed under the Apache License, Version 1.0": [],
        "Licensed under the BSD 4-Clause License": [],
        "Licensed under CC BY 3.0": [],
        "Released under the GNU Lesser General Public License, version 2": [],
        "Released under the MIT Press imprint": [],
    }
    notices_by_text = dict(
        frame(spark, list(enumerate(cases)))
        .select("text", detect_licenses("text"))
        .collect()
    )
    assert {
        text: [notice[:2] for notice in notices_by_text[text]] for text in cases
    } == cases


def test_distinguishes_similar_licenses(spark):
    cc_template = (
        "This work is licensed under a Creative Commons {} 4.0 International License."
    )
    cases = {
        variant: name for name, variants in NOTICES.items() for variant in variants
    } | {
        cc_template.format("Attribution-NoDerivatives"): "CC-BY-ND-4.0",
        cc_template.format("Attribution-NonCommercial-ShareAlike"): "CC-BY-NC-SA-4.0",
        NOTICES["GPL-3.0"][-1].replace("GNU", "GNU Affero"): "AGPL-3.0",
    }
    result_df = frame(spark, list(enumerate(cases))).select(
        "text", detect_licenses("text").license
    )
    assert_same_rows(result_df, [(text, [name]) for text, name in cases.items()])


def test_detects_full_notice_after_english_prefix_of_any_length(spark):
    filler_words = (
        """A small group of friends met every week near old harbour walls, talking about boats,
    weather and the price of fish. This is not to say that any of them would work for free, or that
    you may use their notes without asking. It was only under pressure from the town that they
    published a list of all conditions in which it is safe to sail.""".split()
        * 4
    )
    prefixes = [" ".join(filler_words[:count]) for count in range(201)]
    prefixes += [
        stopword + " other" * count for stopword in ("a", "the") for count in range(40)
    ]
    cases = [
        (
            f"{prefix} {variant}",
            (name, 1.0, len(prefix) + 1, len(prefix) + 1 + len(variant.rstrip("."))),
        )
        for name, variants in NOTICES.items()
        for variant in variants
        for prefix in prefixes
    ]
    docs_df = frame(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    notices_by_id = dict(docs_df.select("doc_id", detect_licenses("text")).collect())
    mismatch_count = sum(
        notices_by_id[doc_id] != [notice] for doc_id, (_, notice) in enumerate(cases)
    )
    assert not mismatch_count, f"{mismatch_count} of {len(cases)} notices"


@pytest.fixture(scope="module")
def model(spark, docs):
    return train_language_model(frame(spark, docs), per_language=25)


def test_splits_multilingual_text_into_language_spans(spark, model):
    rng = random.Random(6)
    lengths = {"en": 30, "de": 70, "ru": 2, "es": 20}
    mixed_text = " ".join(
        generate_text(rng, length, lang) for lang, length in lengths.items()
    )
    texts = [
        mixed_text,
        None,
        "",
        "12 ?! 😀",
        "漢字",
        *(generate_text(rng, 8, lang) for lang in SYLLABLES),
    ]
    labelled_df = frame(spark, list(enumerate(texts))).select(
        "doc_id", detect_language("text", model)
    )
    mixed_result, *other_results = (row[1] for row in sorted(labelled_df.collect()))
    assert mixed_result.lang == "de" and 0.5 < mixed_result.score < 0.8
    assert [span.lang for span in mixed_result.spans] == ["en", "de", "ru", "es"]
    assert [span.end for span in mixed_result.spans] == pytest.approx(
        [30, 100, 102, 122], abs=1
    )
    assert [tuple(result) for result in other_results[:3]] == [("und", 0.0, [])] * 3
    assert other_results[3].lang in SYLLABLES and [
        result.lang for result in other_results[4:]
    ] == list(SYLLABLES)


def test_filter_drops_only_texts_without_a_language(spark, docs, model):
    rows = [doc for doc in docs if doc[2] or not any(map(str.isalpha, doc[1] or ""))]
    filtered_df = filter_by_language_score(frame(spark, rows), model)
    assert_same_rows(
        filtered_df, [(*doc, *CONFLICTING_COLUMN_NAMES) for doc in rows if doc[2]]
    )


def test_model_trained_without_labels_returns_undetermined(spark):
    unlabelled_df = frame(spark, [(1, "some words", None), (2, None, "en")])
    result_df = unlabelled_df.select(
        detect_language("text", train_language_model(unlabelled_df)).lang
    )
    assert_same_rows(result_df, [("und",)] * 2)


@pytest.mark.parametrize("part_bytes", [1 << 20, 900])
def test_contamination_report_matches_brute_force(spark, docs, part_bytes):
    long_texts = [doc[1] for doc in docs if 300 < len(doc[1] or "") < 2000]
    items = [
        (item_id, text[40:190].upper().replace(" ", ", "))
        for item_id, text in enumerate(long_texts[:11])
    ]
    items += [
        (20, "ab ab"),
        (21, "AB, ab!"),
        (21, "😀 é"),
        (22, None),
        (23, "?"),
        (None, "a b"),
    ]
    benchmark_df = frame(spark, items).withColumnRenamed("doc_id", "item_id")
    result_df = decontamination.find_contamination(
        frame(spark, docs), benchmark_df, part_bytes=part_bytes
    )
    report_df = result_df.select(
        "document.doc_id", "n_words", "n_hit", "items", "contaminated"
    )
    assert_same_rows(report_df, brute_force.compute_contamination(docs, items))


def test_removes_passages_and_drops_documents_at_five_percent_overlap(spark):
    benchmark_df = frame(spark, [(1, "two words"), (2, "words more")]).withColumn(
        "item_id", lit(1)
    )
    texts = [
        "é, Two-words more; rest",
        "two words" + " x" * 38,
        "two words" + " x" * 39,
        None,
    ]
    docs_df = frame(spark, list(enumerate(texts)))
    cleaned_df = decontamination.remove_benchmark_passages(
        docs_df, benchmark_df
    ).select("doc_id", "text")
    assert_same_rows(
        cleaned_df, list(enumerate(["é, ; rest", " x" * 38, " x" * 39, None]))
    )
    assert_same_rows(
        decontamination.drop_contaminated(docs_df, benchmark_df).select("doc_id"),
        [(2,), (3,)],
    )
    assert (
        decontamination.drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 4
    )


def test_scans_handle_empty_input(spark):
    assert scan_credentials(frame(spark, [])).isEmpty()
    assert frame(spark, []).select(detect_licenses("text")).collect() == []
