"""Tests for source mixing, token files and the end-to-end pipeline."""

import json
import os
import random
from array import array
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import assert_same_rows, frame, generate_text
from wellfield.llm import mixing
from wellfield.llm.token_files import (
    _CachingEncoder,
    read_token_files,
    write_token_files,
)

RECIPE = mixing.MixConfig(block_words=16, shard_blocks=50)


def test_different_keys_produce_different_permutations(spark):
    indices_df = spark.range(1, 40).selectExpr(
        "id AS n", "explode(sequence(0, id - 1)) AS i"
    )
    rows = indices_df.selectExpr(
        "n", "i", *(mixing.permute_index("i", "n", key) for key in "12")
    ).collect()
    for col_index in (2, 3):
        assert sorted((row.n, row[col_index]) for row in rows) == sorted(
            row[:2] for row in rows
        )
    assert sum(len(set(row[1:])) == 3 for row in rows) > 0.75 * len(rows)


def test_sources_meet_targets_regardless_of_row_order_and_partitioning(spark, docs):
    source_sizes = Counter()
    sampled_counts = Counter()
    for _, text, _, source in docs:
        source_sizes[source] += len(brute_force.words(text))
    targets = brute_force.compute_mix_targets(source_sizes)
    rows = mixing.mix_report(frame(spark, docs), RECIPE).collect()
    expected_doc_sizes = Counter(
        (doc[0], len(brute_force.words(doc[1]))) for doc in docs
    )
    assert Counter(row[:2] for row in rows) == expected_doc_sizes
    for row in rows:
        assert (
            row.target == pytest.approx(targets[row.source])
            and row.taken <= 2 * row.size
        )
        sampled_counts[row.source] += row.taken
    assert sampled_counts == pytest.approx(targets, abs=0.51)
    reordered_report_df = mixing.mix_report(
        frame(spark, docs[::-1]).repartition(5), RECIPE
    )
    assert_same_rows(reordered_report_df, rows)


def test_shards_contain_full_blocks_from_multiple_sources(spark):
    sources = "aaabbbbccccd"
    rows = [
        (n, " ".join(f"{n}:{i}" for i in range(97)), "en", sources[n % 12])
        for n in range(60)
    ]
    blocks = mixing.build_training_blocks(frame(spark, rows), RECIPE).collect()
    targets = brute_force.compute_mix_targets(
        {source: 5 * 97 * sources.count(source) for source in "abcd"}
    )
    for source, target in targets.items():
        stream = [word for row in rows if row[3] == source for word in row[1].split()]
        source_blocks = [block for block in blocks if block.source == source]
        assert all(
            block.words == stream[16 * block.block :][: len(block.words)]
            for block in source_blocks
        )
        assert len({(block.epoch, block.block) for block in source_blocks}) == len(
            source_blocks
        )
        assert sum(len(block.words) for block in source_blocks) == pytest.approx(
            target, abs=0.51
        )
        assert sum(len(block.words) != 16 for block in source_blocks) <= 2
    first_shard = [block for block in blocks if block.shard == 0]
    assert (
        sorted(block.slot for block in first_shard) == list(range(len(first_shard)))
        and 40 < len(first_shard) < 60
    )
    assert len({block.source for block in first_shard}) >= 3


def test_report_word_counts_match_packed_blocks(spark, capsys):
    rows = [(n, f"{n}\n " * (7 * n), "en", "abc"[n % 3]) for n in range(20)]
    rows += [rows[5], (5, "5 5", "en", "c"), (None, "None " * 40, "en", None)]
    packed_counts = Counter()
    reported_counts = Counter()
    for block in mixing.build_training_blocks(frame(spark, rows), RECIPE).collect():
        word_doc_ids = [
            doc_id
            for doc_id, count in zip(block.doc_ids, block.word_counts)
            for _ in range(count)
        ]
        assert block.words == list(map(str, word_doc_ids))
        packed_counts.update(word_doc_ids)
    report_df = mixing.mix_report(frame(spark, rows), RECIPE)
    for row in report_df.collect():
        reported_counts[row.doc_id] += row.taken
    assert reported_counts == packed_counts
    report_df.explain()
    plan = capsys.readouterr().out
    assert "dense_rank" in plan and "split(" in plan


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_round_trip(spark, docs, target, name):
    tokenizer_path = str(Path(os.environ["TOKENIZER_DIR"], name))
    rows = [*docs, (2000, "It's <|endoftext|>x \u0301e ΟΔΟΣ İ 's")]
    write_token_files(frame(spark, rows), target, tokenizer_path, segment_bytes=5000)
    actual = sorted(
        read_token_files(spark, target).collect(), key=lambda row: row.start
    )

    encode = Tokenizer.from_file(tokenizer_path).encode
    expected = [
        (r[0], (*encode(r[1] or "", add_special_tokens=False).ids, 2)) for r in rows
    ]
    assert Counter(
        (row.doc_id, tuple(array("I", row.ids))) for row in actual
    ) == Counter(expected)
    assert [row.doc_id for row in actual] == [
        doc[0] for doc in brute_force.sort_by_doc_id(rows)
    ]
    assert [row.start for row in actual] == [
        0,
        *(row.start + row.n_tokens for row in actual[:-1]),
    ]
    assert_same_rows(
        read_token_files(spark, target, actual[7].start, actual[30].start), actual[7:30]
    )


def word_tokenizer() -> dict:
    return json.loads(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_bytes()
    )


def test_word_is_encoded_once_regardless_of_case_and_punctuation(monkeypatch):
    encoder = _CachingEncoder(json.dumps(word_tokenizer()))
    calls = []
    original_word_ids = encoder._word_ids
    monkeypatch.setattr(
        encoder, "_word_ids", lambda word: calls.append(word) or original_word_ids(word)
    )
    for text in ("well Well, (WELL) well.", "Well. well,well well12"):
        encoder.encode(pa.array([text]))
    assert sorted(filter(None, calls)) == [b"(", b")", b",", b".", b"1", b"2", b"well"]


@pytest.mark.parametrize("variant", ["as given", "cased", "uncut", "added word"])
def test_cached_token_ids_match_full_text_encoding(variant):
    config = word_tokenizer()
    if variant == "cased":
        config["normalizer"]["normalizers"].pop()
    elif variant == "uncut":
        config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] = r"\S+"
    elif variant == "added word":
        config["added_tokens"][0]["content"] = "Well."
    # Build random test strings from fragments that are error-prone to normalise and pre-tokenize.
    fragments = [
        *"aJIsStT''.,=<>[`@{19  \n\0\x1c\x7f\x85\xa0éÉİΣ×²中\u0301\u030c\u0338\u0958\u212a"
    ]
    fragments += [*"ÀÞßÿ÷", "Well", "re", "LL", "<|endoftext|>", "<|ENDOFTEXT|>"]
    rng = random.Random(3)
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)
    ]
    encoder = _CachingEncoder(json.dumps(config))
    tokenizer = Tokenizer.from_str(json.dumps(config))
    for texts in ([""], [" ", "\xa0"], ["A"], random_texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_pipeline_applies_every_stage(spark, docs, tmp_path, target):
    question = generate_text(random.Random(7), 30)
    rows = [*docs, (2000, f"{question} and little else", "en", "web")]
    documents_df = frame(spark, rows).withColumn("n_chars", length("text"))
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = frame(spark, [(1, question)]).selectExpr("doc_id AS item_id", "text")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    token_rows = corpus_pipeline.run(spark, str(tmp_path), target).collect()

    stage_dfs = [
        spark.read.parquet(f"{target}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == documents_df.dtypes for df in stage_dfs)
    lang_filtered, deduped, decontaminated, mixed = (df.collect() for df in stage_dfs)
    assert {doc[1] for doc in rows if doc[2]} <= {row.text for row in lang_filtered} - {
        None,
        "",
    }
    components = brute_force.find_near_duplicates(lang_filtered)
    assert {row.doc_id for row in deduped} == {
        component for _, _, component, _ in components
    }
    assert len({row.text for row in deduped}) == len(deduped) < len(lang_filtered)
    assert (
        set(decontaminated)
        == {row for row in deduped if row.doc_id != 2000}
        != set(deduped)
    )
    words_before, words_after = (
        sum(len(brute_force.words(row.text)) for row in output)
        for output in (decontaminated, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=4)
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert Counter(row.doc_id for row in token_rows) == Counter(
        row.doc_id for row in mixed
    )


def test_stage_deletes_earlier_checkpoints_only_when_reading_saved_result(
    spark, tmp_path, target
):
    frame(spark, []).withColumn("item_id", lit(1)).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    mixed_df = corpus_pipeline.mix_sources(
        spark, frame(spark, [(1, "a b", "en", "web")]), ""
    )
    checkpoint_files = [Path(urlparse(file).path) for file in mixed_df.inputFiles()]
    corpus_pipeline.decontaminate(spark, mixed_df, str(tmp_path)).write.parquet(target)
    assert checkpoint_files and all(file.exists() for file in checkpoint_files)
    saved_df = spark.read.parquet(target)
    assert corpus_pipeline.decontaminate(spark, saved_df, str(tmp_path)).count() == 2
    assert not any(file.exists() for file in checkpoint_files)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    frame(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    frame(spark, []).withColumn("item_id", lit(1)).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
