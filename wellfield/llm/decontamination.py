"""Detect benchmark passages in training documents, using one FM-index per corpus shard."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from wellfield.llm.kernels.arrays import (
    merged,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from wellfield.llm.kernels.fm_index import FMIndex
from wellfield.llm.kernels.words import TERM_REGEX, EncodedWords, split_terms
from wellfield.llm.staging import with_running_total, stage_dataframe, make_text_udf
from wellfield.sources.scratch import release_checkpoints

_MATCH_SCHEMA = """struct<n_words: bigint, n_hit: bigint, items: array<string>,
    spans: array<struct<first_word: int, end_word: int, start: int, end: int>>>"""

_SEPARATOR, _FIRST_WORD = 1, 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_percent: float = 5,
    part_bytes: int = 8 << 20,
) -> DataFrame:
    """Return each row as a ``document`` struct, with its overlap with ``benchmark(item_id, text)``.

    Text is split into words on ASCII punctuation, space and control characters, and A to Z are
    lowercased. Items are matched by their n-grams of ``window`` words; a shorter item is treated as
    a single n-gram. The result has ``n_words``; ``n_hit``, the number of words covered by a match;
    the sorted IDs of the matching ``items``; the merged ``spans`` to remove, as word and code point
    offsets; and ``contaminated``, true if at least one word and ``max_percent`` of all words match.

    Null texts have no words. Items that share an ID count as one; an item with a null ID still
    matches words, but is not listed.

    The documents are not shuffled. The benchmark is broadcast in parts of at most ``part_bytes``
    plus one item; each additional part requires another pass over the corpus.
    """
    matches_df = docs.select(
        struct("*").alias("document"), lit(None).cast(_MATCH_SCHEMA).alias("found")
    )
    checkpoint_df = None
    for part_index, part in enumerate(_parts(benchmark, part_bytes)):
        if part_index:
            matches_df = stage_dataframe(matches_df)
            release_checkpoints(checkpoint_df)
            checkpoint_df = matches_df
        phrases = docs.sparkSession.sparkContext.broadcast(
            _build_ngram_index(part, window)
        )
        search_udf = make_text_udf(partial(_search_shard, phrases), _MATCH_SCHEMA)
        matches_df = matches_df.withColumn(
            "found", search_udf(expr("string(document.text)"), "found")
        )
    return matches_df.select(
        "document", "found.*", _is_contaminated(max_percent).alias("contaminated")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by `find_contamination` and return the rest unchanged."""
    matches_df = find_contamination(docs, benchmark, **options)
    return matches_df.filter("NOT contaminated").select("document.*")


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Remove the spans reported by `find_contamination` from each text, keeping all rows."""
    starts_expr = "concat(array(0), spans.end)"
    ends_expr = "concat(spans.start, array(length(document.text)))"
    segments_expr = f"zip_with({starts_expr}, {ends_expr}, (a, b) -> substring(document.text, a + 1, b - a))"
    cleaned_text = expr(
        f"if(n_hit = 0, document.text, array_join({segments_expr}, ''))"
    )
    matches_df = find_contamination(docs, benchmark, **options)
    return matches_df.select(
        col("document").withField("text", cleaned_text).alias("cut")
    ).select("cut.*")


def _is_contaminated(max_percent: float) -> Column:
    return expr(
        f"found.n_hit > 0 AND 100 * found.n_hit >= {max_percent} * found.n_words"
    )


def _parts(benchmark: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    items_df = benchmark.selectExpr(
        "string(item_id) AS item_id",
        "string(text) AS text",
        "octet_length(concat_ws(' ', item_id, text)) + 1 AS size",
    )
    if (items_df.agg(F.sum("size")).first()[0] or 0) <= part_bytes:
        yield items_df.toArrow()
        return
    offsets_df, total_bytes = with_running_total(
        items_df.distinct(), ["item_id", "text"], "size", "begin"
    )
    for start in range(0, total_bytes, part_bytes):
        yield offsets_df.filter(
            col("begin").between(start, start + part_bytes - 1)
        ).toArrow()


def _build_ngram_index(items: pa.Table, window: int) -> dict:
    """Tokenize the items and record each n-gram's end offset, length and source item."""
    words = split_terms(items["text"].combine_chunks())
    word_counts = np.diff(words.offsets)
    ngram_lengths = np.minimum(word_counts, window)
    ngram_counts = np.where(word_counts > 0, word_counts - ngram_lengths + 1, 0)
    item_indices = offsets_to_segment_ids(lengths_to_offsets(ngram_counts))
    return {
        "vocabulary": words.vocabulary,
        "ids": words.ids,
        "ends": concat_ranges(words.offsets[:-1] + ngram_lengths, ngram_counts),
        "lengths": ngram_lengths[item_indices],
        "item": item_indices,
        "item_ids": items["item_id"].to_pylist(),
    }


def _search_shard(phrases: Broadcast, texts: pa.Array, earlier: pa.Array) -> pa.Array:
    """Search a shard for one benchmark part and merge the matches into the ``earlier`` results."""
    words = split_terms(texts)
    spans_by_row, items_by_row = _find_matches(words, phrases.value)
    results = []
    for row, (word_count, previous) in enumerate(
        zip(np.diff(words.offsets).tolist(), earlier.to_pylist())
    ):
        result = previous or {
            "n_words": word_count,
            "n_hit": 0,
            "items": [],
            "spans": [],
        }
        if row in spans_by_row:
            previous_spans = [
                (span["first_word"], span["end_word"]) for span in result["spans"]
            ]
            starts, ends = merged(*np.array(previous_spans + spans_by_row[row]).T)
            result["n_hit"] = int((ends - starts).sum())
            result["items"] = sorted(
                (items_by_row[row] - {None}).union(result["items"])
            )
            result["spans"] = _to_code_point_spans(
                starts.tolist(), ends.tolist(), texts[row]
            )
        results.append(result)
    return pa.array(results, earlier.type)


def _find_matches(
    words: EncodedWords, phrases: dict
) -> tuple[dict[int, list], dict[int, set]]:
    """Return the merged word ranges and the matching item IDs for each text with a match."""
    index = FMIndex(np.insert(words.ids + _FIRST_WORD, words.offsets[1:], _SEPARATOR))
    doc_offsets = words.offsets + np.arange(len(words.offsets))
    symbol_lookup = pc.add(
        pc.index_in(phrases["vocabulary"], words.vocabulary), _FIRST_WORD
    )
    symbols = symbol_lookup.fill_null(-1).to_numpy()[phrases["ids"]]
    first_rows, counts = index.search(symbols, phrases["ends"], phrases["lengths"])

    # Identical n-grams share a suffix array range and length; deduplicate to locate each only once.
    hits = np.flatnonzero(counts)
    matches = np.stack([first_rows, counts, phrases["lengths"]])[:, hits]
    (first_rows, counts, lengths), inverse = np.unique(
        matches, axis=1, return_inverse=True
    )
    starts = index.locate(concat_ranges(first_rows, counts))
    ngram_ids = offsets_to_segment_ids(lengths_to_offsets(counts))

    spans_by_row = defaultdict(list)
    items_by_row = defaultdict(set)
    items_by_ngram = defaultdict(set)
    for ngram_id, item_index in zip(inverse.tolist(), phrases["item"][hits].tolist()):
        items_by_ngram[ngram_id].add(phrases["item_ids"][item_index])
    rows = np.searchsorted(doc_offsets, starts, "right") - 1
    for row, ngram_id in set(zip(rows.tolist(), ngram_ids.tolist())):
        items_by_row[row] |= items_by_ngram[ngram_id]
    starts, ends = merged(starts, starts + lengths[ngram_ids])
    rows = np.searchsorted(doc_offsets, starts, "right") - 1
    for row, start, end in zip(
        rows.tolist(), starts - doc_offsets[rows], ends - doc_offsets[rows]
    ):
        spans_by_row[row].append((start, end))
    return spans_by_row, items_by_row


def _to_code_point_spans(
    starts: list[int], ends: list[int], text: pa.Scalar
) -> list[dict]:
    word_spans = [
        word.span()
        for word in re.finditer(TERM_REGEX, str(text.as_buffer(), "utf-8", "replace"))
    ]
    return [
        {
            "first_word": start,
            "end_word": end,
            "start": word_spans[start][0],
            "end": word_spans[end - 1][1],
        }
        for start, end in zip(starts, ends)
    ]
