"""Write and read a corpus as one stream of token ids in patched frame-of-reference (PFOR) blocks.

The stream is split into *segments* of whole documents. A token file directory holds two Parquet
tables, so that Spark can commit them on any file system regardless of task retries:

``segments``
    ``part`` (file number), ``offset`` (number of preceding ids in that file), ``doc_ids``,
    ``lengths``, the encoded ``blocks`` (see `wellfield.llm.kernels.pfor`) and their index,
    ``block_starts``.
``parts``
    ``part``, ``n_tokens`` and ``first`` (number of ids in all preceding files). Written last.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, expr, xxhash64
from tokenizers import Tokenizer

from wellfield.llm.blocks import arrow_schema
from wellfield.llm.kernels import pfor
from wellfield.llm.kernels.arrays import (
    to_binary_array,
    flatten_strings,
    covered,
    lengths_to_offsets,
)
from wellfield.llm.kernels.words import (
    STEP_BYTES,
    EncodedWords,
    split_words,
    iter_batch_slices,
)
from wellfield.llm.staging import with_running_total, short_lived_shuffles, select_texts
from wellfield.sources.folder import read_file

_SEGMENTS_SCHEMA = """part int, offset bigint, n_tokens bigint, doc_ids array<bigint>,
    lengths array<bigint>, block_starts array<int>, blocks binary"""
_PARTS_SCHEMA = "part int, first bigint"

# Each Python worker caches the token ids of this many short words, and tokenizes in small batches.
_WORD_CACHE_SIZE = 690_000
_SHORT_WORD_BYTES = 32
_WORDS_PER_CALL = 4096

# Word-by-word tokenization is used only if it matches whole-text tokenization on this text.
_PROBE_TEXT = " It's  a\tb,\n\nc. (d) 12 é x\r\n"

# Preprocessing steps of CLIP-style tokenizers. `_pre_tokenize_words` is exact for these steps.
_EXPECTED_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_EXPECTED_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# The lowest UTF-8 leading byte of any combining character.
_FIRST_COMBINING_BYTE = 0xCC


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    eos_id: int = 2,
    percentile: float = 96,
    segment_bytes: int = STEP_BYTES,
) -> None:
    """Tokenize all texts, each followed by ``eos_id``, in ``doc_id`` order to a new ``output_dir``.

    ``tokenizer_file`` is a JSON file for the tokenizers library; no special tokens are added. Null
    or empty text is encoded as just ``eos_id``. Null ids sort last, and rows with the same id are
    all written, ordered by text hash. Each block is packed at the bit width that fits
    ``percentile`` percent of its ids; at 96 the exceptions never cost more than the bit they save.
    """
    spark = docs.sparkSession
    broadcast = spark.sparkContext.broadcast(
        {"definition": read_file(spark, tokenizer_file)}
    )
    schema = arrow_schema(_SEGMENTS_SCHEMA)

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _CachingEncoder(broadcast.value["definition"])
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for rows in (
            b[row_slice]
            for b in batches
            for row_slice in iter_batch_slices(b["text"], segment_bytes)
        ):
            ids, offsets = broadcast.value["encoder"].encode(rows["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            data, block_starts = pfor.encode(ids, percentile)
            doc_fields = rows["doc_id"].to_pylist(), np.diff(offsets) + 1
            segment = (
                partition_id,
                offset,
                len(ids),
                *doc_fields,
                block_starts,
                data.tobytes(),
            )
            yield pa.record_batch([[value] for value in segment], schema=schema)
            offset += len(ids)

    sorted_df = select_texts(docs).orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
    with short_lived_shuffles(spark):
        sorted_df.mapInArrow(encode_segments, _SEGMENTS_SCHEMA).write.parquet(
            f"{output_dir}/segments"
        )
    token_counts = (
        _read_segments(spark, output_dir)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    parts, _ = with_running_total(token_counts, ["part"], "n_tokens", "first")
    parts.write.parquet(f"{output_dir}/parts")
    broadcast.destroy()


def read_token_files(
    spark: SparkSession,
    token_dir: str,
    start_offset: int = 0,
    end_offset: int | None = None,
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` in the stream, ``n_tokens`` and token ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, including the EOS id. Only documents that
    start in ``[start_offset, end_offset)`` are read, and only their blocks are decoded.
    """
    end_offset = np.iinfo(np.int64).max if end_offset is None else end_offset
    result_ddl = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    schema = arrow_schema(result_ddl)

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (row for batch in batches for row in batch.to_struct_array()):
            segment_start = segment["start"].as_py()
            offsets = lengths_to_offsets(segment["lengths"].values.to_numpy())
            first_doc, end_doc = np.searchsorted(
                segment_start + offsets[:-1],
                [start_offset, max(start_offset, end_offset)],
            )
            offsets = offsets[first_doc : end_doc + 1]
            block_slice = slice(
                offsets[0] // pfor.BLOCK_SIZE, -(-offsets[-1] // pfor.BLOCK_SIZE)
            )
            data = np.frombuffer(segment["blocks"].as_buffer(), np.uint8)
            ids = pfor.decode(
                data, segment["block_starts"].values.to_numpy()[block_slice]
            )
            ids = to_binary_array(
                offsets - block_slice.start * pfor.BLOCK_SIZE,
                ids.astype("<u4", copy=False),
            )
            doc_ids = segment["doc_ids"].values[first_doc:end_doc]
            yield pa.record_batch(
                [doc_ids, segment_start + offsets[:-1], np.diff(offsets), ids], schema
            )

    return (
        _read_segments(spark, token_dir)
        .join(spark.read.schema(_PARTS_SCHEMA).parquet(f"{token_dir}/parts"), "part")
        .withColumn("start", expr("first + offset"))
        .filter(f"start < {end_offset} AND start + n_tokens > {start_offset}")
        .select("start", "doc_ids", "lengths", "block_starts", "blocks")
        .mapInArrow(decode_documents, result_ddl)
    )


def _read_segments(spark: SparkSession, token_dir: str) -> DataFrame:
    return spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{token_dir}/segments")


class _CachingEncoder:
    """A tokenizer wrapper that caches token ids per word, provided no token spans whitespace.

    If the tokenizer also lowercases and splits on punctuation, ``Well,`` and ``(well)`` reuse the
    cache entry for ``well``.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._known: dict[bytes, bytes] = {}
        full_text_ids, *per_word_ids = self._ids(
            [_PROBE_TEXT.encode(), *_PROBE_TEXT.encode().split()]
        )
        word_suffix = getattr(self._model, "end_of_word_suffix", None)
        self._by_word = bool(word_suffix) and full_text_ids == b"".join(per_word_ids)
        self._by_part = _supports_word_splitting(json.loads(definition))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit them."""
        if self._by_word:
            words = split_words(texts)
            encoded = self._vocabulary_ids(words).take(words.ids)
            bounds = words.offsets
        else:
            full_text_ids = self._ids(texts.cast(pa.binary()).to_pylist())
            encoded = pa.array(full_text_ids, pa.large_binary())
            bounds = slice(None)
        data, offsets = flatten_strings(encoded)
        return data.view(np.uint32), offsets[bounds] // 4

    def _vocabulary_ids(self, words: EncodedWords) -> pa.Array:
        if not self._by_part:
            return self._remembered(words.spellings())
        pre_tokens = _pre_tokenize_words(words.vocabulary)
        data, offsets = flatten_strings(
            self._remembered(pre_tokens.spellings()).take(pre_tokens.ids)
        )
        return to_binary_array(offsets[pre_tokens.offsets], data).cast(
            pa.large_binary()
        )

    def _remembered(self, words: list[bytes]) -> pa.Array:
        encoded = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i in cache_misses:
            encoded[i] = self._word_ids(words[i])
        cacheable = (
            (words[k], encoded[k])
            for k in cache_misses
            if len(words[k]) <= _SHORT_WORD_BYTES
        )
        self._known.update(islice(cacheable, _WORD_CACHE_SIZE - len(self._known)))
        return pa.array(encoded, pa.large_binary())

    def _word_ids(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if self._by_part and word.isalpha() and word.islower():
            # Skip preprocessing for a-z words: it is a no-op and costs more than the encoding.
            ids = [token.id for token in self._model.tokenize(text)]
        else:
            ids = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        return array("I", ids).tobytes()

    def _ids(self, texts: list[bytes]) -> Iterator[bytes]:
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts[start : start + _WORDS_PER_CALL]
            decoded = [text.decode(errors="replace") for text in batch]
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            ):
                yield array("I", encoding.ids).tobytes()


def _supports_word_splitting(config: dict) -> bool:
    added_tokens = config.get("added_tokens", [])
    return (
        config.get("normalizer")
        == {"type": "Sequence", "normalizers": _EXPECTED_NORMALIZERS}
        and config.get("pre_tokenizer")
        == {"type": "Sequence", "pretokenizers": _EXPECTED_PRE_TOKENIZERS}
        and all(
            token["content"].startswith("<") and not token["normalized"]
            for token in added_tokens
        )
    )


def _pre_tokenize_words(words: pa.Array) -> EncodedWords:
    """Lowercase and split words only where the tokenizer is guaranteed to do the same.

    Handles ASCII characters and Latin-1 letters. An apostrophe stays attached to the letters after
    it. Words containing ``<`` may include an added token and are left unchanged.
    """
    data, offsets = flatten_strings(words)
    protected_ends = np.searchsorted(offsets, np.flatnonzero(data == ord("<")), "right")
    is_editable = ~covered(
        len(data), offsets[protected_ends - 1], offsets[protected_ends]
    )
    # The letters À to ÿ are encoded as C3 plus one byte; exclude the non-letters × and ÷.
    is_accented = np.zeros(len(data), bool)
    is_accented[1:] = (
        (data[:-1] == 0xC3) & (data[1:] >> 6 == 2) & (data[1:] | 32 != 0xB7)
    )
    is_accented[offsets[offsets < len(data)]] = False
    is_letter = ((data | 32) - ord("a") < 26) | is_accented | np.roll(is_accented, -1)
    is_upper = is_editable & ((data - ord("A") < 26) | is_accented & (data < 0x9F))
    is_digit = data - ord("0") < 10
    is_splittable = is_editable & (is_letter | (data > ord(" ")) & (data <= ord("~")))
    is_letter_boundary = (is_letter[:-1] != is_letter[1:]) & (data[:-1] != ord("'"))
    split_points = (
        np.flatnonzero(
            is_splittable[:-1]
            & is_splittable[1:]
            & (is_letter_boundary | is_digit[:-1] | is_digit[1:])
        )
        + 1
    )
    lowercased = np.where(
        is_upper & (np.roll(data, -1) < _FIRST_COMBINING_BYTE), data | 32, data
    )
    delimited = np.insert(lowercased, split_points, ord(" "))
    offsets = offsets + np.searchsorted(split_points, offsets)
    return split_words(to_binary_array(offsets, delimited).view(pa.string()))
