"""Edge-case tests for the four deduplication operators, using many small blocks and shards."""

import random

import pytest
from pyspark.sql.functions import expr, sha2

from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    assert_same_rows,
    apply_random_edits,
    frame,
    generate_edge_case_documents,
    generate_text,
)
from wellfield.llm import repeated_bytes
from wellfield.llm.exact_copies import (
    drop_exact_duplicates,
    exact_copies,
    normalised_text,
)
from wellfield.llm.near_copies import LSHConfig, drop_near_duplicates, near_copies
from wellfield.llm.repeated_bytes import remove_repeated_bytes
from wellfield.llm.repeated_words import remove_repeated_words


def test_exact_duplicates_match_brute_force(spark, docs):
    # Texts that end exactly on a radix digit boundary or differ only in their last byte.
    boundary_texts = [
        "q" * 4,
        "q" * 4,
        "q" * 5,
        "q" * 68,
        "q" * 68,
        "q" * 900 + "é",
        "q" * 900 + "è",
    ]
    rows = docs + list(enumerate(boundary_texts, 2000))
    result_df = exact_copies(
        frame(spark, rows), sha2(normalised_text(), 256), first_digit=4
    )
    assert_same_rows(result_df, brute_force.find_exact_duplicates(rows))


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    texts = [
        (3, "a  b"),
        (3, "a  b"),
        (4, "a\nb"),
        (None, "a b"),
        (5, " a b"),
        (None, None),
    ]
    rows = [(*pair, None, "web") for pair in texts]
    deduped_df = drop_exact_duplicates(frame(spark, rows))
    assert_same_rows(
        deduped_df, [(*rows[index], *CONFLICTING_COLUMN_NAMES) for index in (0, 4, 5)]
    )


@pytest.mark.parametrize("window", [20, 3])
def test_remove_repeated_words_matches_brute_force(spark, docs, window):
    deduped_df = remove_repeated_words(frame(spark, docs), window, block_bytes=6000)
    assert_same_rows(deduped_df, brute_force.deduplicate_words(docs, window))


def test_prefix_doubling_stops_when_no_window_repeats(spark):
    rows = [(1, "a b\tc d e f g"), (2, None)]
    deduped_df = remove_repeated_words(frame(spark, rows))
    assert_same_rows(deduped_df, [(1, 7, 0, "a b c d e f g"), (2, 0, 0, "")])


def test_remove_repeated_bytes_with_queues_spilled_to_disk(spark, docs):
    deduped_df = remove_repeated_bytes(
        frame(spark, docs), 100, 30_000, 100_000, block_bytes=6000
    )
    assert_same_rows(deduped_df, brute_force.deduplicate_bytes(docs, 100))


def test_frequent_line_does_not_skew_shards(spark, monkeypatch):
    rng = random.Random(2)
    anchor_sizes = []
    original_anchored = repeated_bytes._anchored
    rows = [
        (doc_id, f"{generate_text(rng, 2)} ALL THE SAME {generate_text(rng, 2)}")
        for doc_id in range(400)
    ]

    def record_anchor_sizes(*args):
        pieces_df = original_anchored(*args)
        anchor_sizes.extend(
            pieces_df.groupBy("anchor").agg(expr("sum(length(piece))")).collect()
        )
        return pieces_df

    monkeypatch.setattr(repeated_bytes, "_anchored", record_anchor_sizes)
    deduped_df = remove_repeated_bytes(frame(spark, rows), 18, shard_bytes=3000)
    assert_same_rows(deduped_df, brute_force.deduplicate_bytes(rows, 18))
    assert max(size for _, size in anchor_sizes) <= 1500


def test_near_duplicates_with_dense_cluster_edit_chain_and_shared_passage(spark, docs):
    rng = random.Random(3)
    original = generate_text(rng, 120)
    passage = generate_text(rng, 70)
    edit_chain = [generate_text(rng, 90)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        apply_random_edits(rng, original, rng.randint(1, 7)) for _ in range(150)
    ] + edit_chain
    texts += [f"{passage} {generate_text(rng, rng.randint(8, 40))}" for _ in range(100)]
    rows = docs + list(enumerate(texts, 2000))
    assert_same_rows(
        near_copies(frame(spark, rows), block_bytes=20_000),
        brute_force.find_near_duplicates(rows),
    )


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    # Sharing six of seven shingles is exactly at the Jaccard threshold; sharing five is below it.
    words = [f"w{i}" for i in range(30)]
    boundary_texts = [" ".join(words[start : start + 11]) for start in (0, 1, 3)]
    rows = generate_edge_case_documents() + [
        (2000 + n, text, None, None) for n, text in enumerate(boundary_texts)
    ]
    canonical_ids = {
        doc_id
        for doc_id, *_, is_canonical in brute_force.find_near_duplicates(rows)
        if is_canonical
    }
    assert canonical_ids & {2000, 2001, 2002} == {2000, 2002}
    deduped_df = drop_near_duplicates(
        frame(spark, [*rows, rows[-1]]), LSHConfig(), block_bytes=20_000
    )
    assert_same_rows(
        deduped_df,
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows if row[0] in canonical_ids],
    )


@pytest.mark.parametrize(
    "operator", [exact_copies, remove_repeated_words, remove_repeated_bytes]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(frame(spark, [])).isEmpty()
