"""Remove duplicate byte substrings using suffix arrays built by external induced sorting.

Each suffix array covers one shard, so equal substrings must be shuffled to the same shard. Each
window of the target length is therefore partitioned by its *anchor* (a minimizer), a substring
that depends only on the window's content. Adjacent windows usually share an anchor and are
shuffled together as one *chunk*, stored in the ``piece`` column.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wellfield.llm.blocks import (
    Block,
    Columns,
    unpack_messages,
    write_blocks,
    message_schema,
    build_messages,
)
from wellfield.llm.kernels.arrays import (
    to_binary_array,
    flatten_strings,
    hash_combine,
    covered,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
    window_start_mask,
)
from wellfield.llm.kernels.induced_sort import sorted_suffixes
from wellfield.llm.kernels.words import STEP_BYTES
from wellfield.llm.kernels.workspace import GrowingArray, Workspace
from wellfield.llm.staging import stage_dataframe, stage_with_aggregate, select_texts
from wellfield.operators.frames import union_all
from wellfield.sources.scratch import release_checkpoints

_CHUNK_SCHEMA = "piece binary, lead int, rank bigint, block bigint, start int"
_RESULT_SCHEMA = (
    "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
)

_WINDOWS_PER_STEP = 1 << 15
_CHUNKS_PER_STEP = 1 << 13


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 100,
    shard_bytes: int = 4 << 20,
    memory: int = 192 << 20,
    block_bytes: int = STEP_BYTES,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs earlier in the corpus.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8 size), ``n_removed``, ``n_spans``
    (number of removed spans) and the ``kept`` bytes, which may end mid-character. Occurrences are
    ordered by ``doc_id``, then by offset. Substrings are matched against the original input, may
    overlap, and never cross document boundaries. Null ids sort last and rows with the same id are
    taken in read order, so a duplicate row has its text removed. Null text is treated as empty.

    A chunk with a unique anchor cannot be a duplicate and is not shuffled; identical chunks are
    sent only once. Each shard holds about ``shard_bytes`` of chunks and is sorted within ``memory``
    bytes, beyond which arrays and queues spill to disk. Hashes are used only for routing; equality
    is checked on the actual bytes.
    """
    if not 1 < length <= _WINDOWS_PER_STEP:
        raise ValueError(f"the length must be from 2 to {_WINDOWS_PER_STEP}")
    blocks = write_blocks(select_texts(docs), block_bytes=block_bytes)
    repeated_anchors, _ = blocks.census(lambda block: _find_chunks(block, length)[-1])
    chunks, total_bytes = stage_with_aggregate(
        _deduplicate_chunks(
            blocks.visit(
                partial(_extract_candidate_chunks, length),
                _CHUNK_SCHEMA,
                repeated_anchors,
            )
        ),
        "sum(length(piece))",
    )
    first_occurrences = stage_dataframe(
        _anchored(chunks, length, shard_bytes // 2)
        .repartition((total_bytes or 0) // shard_bytes + 1, "anchor")
        .withColumn("alone", expr("count(*) OVER (PARTITION BY anchor) = 1"))
        .sortWithinPartitions("rank", "block", "start")
        .mapInArrow(
            partial(_find_first_occurrences, length, memory),
            message_schema("first", "end"),
        )
    )
    release_checkpoints(chunks)
    messages = first_occurrences.unionByName(repeated_anchors, allowMissingColumns=True)
    return blocks.visit(
        partial(_keep_first_occurrences, length), _RESULT_SCHEMA, messages
    )


def _anchor_length(length: int) -> int:
    return -(-length // 3)


def _find_chunks(block: Block, length: int) -> tuple[np.ndarray, ...]:
    """Return the start, end, anchor offset and anchor hash of each run of same-anchor windows.

    A window's anchor starts at the position, among those where it fits, whose leading bytes have
    the smallest hash; ties go to the leftmost. If the block has messages, only runs with a
    repeated anchor are returned.
    """
    data, offsets = flatten_strings(block.rows["text"])
    anchor_len = _anchor_length(length)
    valid = window_start_mask(offsets, length)
    n_positions = length - anchor_len + 1
    runs = [np.empty((3, 0), np.int64)]
    for batch_start in range(0, len(data) - length + 1, _WINDOWS_PER_STEP):
        batch = data[batch_start : batch_start + _WINDOWS_PER_STEP + length - 1]
        keys = np.zeros(len(batch) - anchor_len + 1, np.uint32)
        for shift in range(min(anchor_len, 6)):
            keys = (keys + batch[shift:][: len(keys)]) * np.uint32(0x9E3779B1)
        keys = keys & 0xFFFF0000 | np.arange(len(keys), dtype=np.uint32)
        span = 1
        while step := min(span, n_positions - span):
            keys = np.minimum(keys[:-step], keys[step:])
            span = span + step
        starts = np.flatnonzero(
            run_start_mask(keys, valid[batch_start : batch_start + len(keys)])
        )
        batch_runs = (
            np.stack([starts, np.append(starts[1:], len(keys)), keys[starts] & 0xFFFF])
            + batch_start
        )
        runs.append(batch_runs[:, valid[batch_runs[0]]])
    starts, ends, anchors = np.concatenate(runs, axis=1)
    hashes = np.zeros(len(anchors), np.uint64)
    for shift in range(anchor_len):
        hashes = hashes * np.uint64(0x100000001B3) + data[shift:].take(anchors)
    hashes = hash_combine(hashes, 0)
    selected = slice(None) if block.mail is None else block.counts(hashes) > 1
    return starts[selected], ends[selected], anchors[selected], hashes[selected]


def _extract_candidate_chunks(length: int, block: Block) -> Columns:
    """Return the chunks with a repeated anchor, keeping only the earliest copy in each batch."""
    data, offsets = flatten_strings(block.rows["text"])
    starts, ends, anchors, _ = _find_chunks(block, length)
    ranks = block.ranks()[np.searchsorted(offsets, starts, "right") - 1]
    corpus_order = np.argsort(ranks, kind="stable")
    unique_chunks = []
    selected = []
    for indices in np.array_split(corpus_order, len(starts) // _CHUNKS_PER_STEP + 1):
        sizes = ends[indices] - starts[indices] + length - 1
        chunks = to_binary_array(
            lengths_to_offsets(sizes), data[concat_ranges(starts[indices], sizes)]
        )
        encoded = chunks.dictionary_encode()
        unique_chunks.append(encoded.dictionary)
        selected.append(
            indices[run_start_mask(np.maximum.accumulate(encoded.indices.to_numpy()))]
        )
    selected = np.concatenate(selected)
    return {
        "piece": pa.concat_arrays(unique_chunks),
        "lead": anchors[selected] - starts[selected],
        "rank": ranks[selected],
        "block": np.full(len(selected), block.number),
        "start": starts[selected],
    }


def _deduplicate_chunks(pieces: DataFrame) -> DataFrame:
    """Keep the earliest copy of each chunk, as later copies cannot contain a first occurrence."""
    earliest = expr("min(struct(rank, block, start, lead)) AS earliest")
    return pieces.groupBy("piece").agg(earliest).select("piece", "earliest.*")


def _anchored(pieces: DataFrame, length: int, most_bytes: int) -> DataFrame:
    """Add the ``anchor`` hash to each chunk, splitting anchors that exceed ``most_bytes`` of chunks.

    A frequent line that appears in many different contexts would skew one shard. Its anchor is
    extended by half of the rest of the window: to the left where the window has room, otherwise to
    the right. The loop terminates because a full-window anchor has only one distinct chunk.
    """
    anchor_len = _anchor_length(length)
    balanced_dfs = []
    while True:
        pieces = pieces.withColumn(
            "anchor", expr(f"xxhash64(substr(piece, lead + 1, {anchor_len}))")
        )
        bytes_per_anchor = pieces.groupBy("anchor").agg(
            expr("sum(length(piece)) AS load")
        )
        skewed_anchors, n_skewed = stage_with_aggregate(
            bytes_per_anchor.filter(col("load") > most_bytes).select("anchor")
        )
        if not n_skewed or anchor_len == length:
            return union_all([*balanced_dfs, pieces])
        balanced_dfs.append(pieces.join(skewed_anchors, "anchor", "anti"))
        step = -(-(length - anchor_len) // 2)
        left = f"struct(0 AS skip, lead - {step} + {length} AS size, lead - {step} AS moved)"
        skip = f"greatest(lead - {step - 1}, 0)"
        right = f"struct({skip} AS skip, length(piece) AS size, lead AS moved)"
        split_chunks = (
            pieces.join(skewed_anchors, "anchor", "semi")
            .selectExpr("*", f"inline(array({left}, {right}))")
            .withColumn("piece", expr("substr(piece, skip + 1, size)"))
            .filter(f"length(piece) >= {length}")
            .selectExpr(
                "piece",
                "moved - skip AS lead",
                "rank",
                "block",
                "start + skip AS start",
            )
        )
        pieces = stage_dataframe(_deduplicate_chunks(split_chunks))
        anchor_len = anchor_len + step


def _find_first_occurrences(
    length: int, memory: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's first-occurrence windows as messages, given a shard in corpus order."""
    workspace = Workspace(memory)
    text = GrowingArray(workspace, np.uint8)
    valid = GrowingArray(workspace, bool)
    chunk_offsets, block_ids, starts = (
        GrowingArray(workspace, np.int64) for _ in range(3)
    )
    for batch in batches:
        # The only chunk with a given anchor shares no window with another chunk or with itself.
        singletons = batch.filter(batch["alone"])
        candidates = batch.filter(pc.invert(batch["alone"]))
        run_starts = singletons["start"].to_numpy()
        sizes = pc.binary_length(singletons["piece"]).to_numpy()
        run_ends = run_starts + sizes - length + 1
        yield pa.record_batch(
            build_messages(
                0, singletons["block"].to_numpy(), first=run_starts, end=run_ends
            )
        )
        data, offsets = flatten_strings(candidates["piece"])
        chunk_offsets.append(offsets[:-1] + text.size)
        block_ids.append(candidates["block"].to_numpy())
        starts.append(candidates["start"].to_numpy())
        text.append(data)
        valid.append(window_start_mask(offsets, length))

    is_first = _mark_leftmost_starts(text.values, valid.values, length, workspace)
    for offset in range(0, text.size, workspace.largest_array):
        run_starts, run_ends = (
            offset + bounds
            for bounds in find_true_runs(
                is_first[offset : offset + workspace.largest_array]
            )
        )
        chunk_ids = np.searchsorted(chunk_offsets.values, run_starts, "right") - 1
        shift = starts.values[chunk_ids] - chunk_offsets.values[chunk_ids]
        messages = build_messages(
            0,
            block_ids.values[chunk_ids],
            first=run_starts + shift,
            end=run_ends + shift,
        )
        yield pa.record_batch(messages)


def _mark_leftmost_starts(
    text: np.ndarray, valid: np.ndarray, length: int, workspace: Workspace
) -> np.ndarray:
    """Mark the leftmost ``valid`` start in each run of suffixes sharing a ``length``-byte prefix."""
    sentinel = len(text)
    is_first = workspace.array(sentinel + 1, bool)
    pending = sentinel
    for starts, lcp in sorted_suffixes(text, length, workspace):
        starts = np.append(pending, np.where(valid[starts], starts, sentinel))
        min_starts = np.minimum.reduceat(
            starts, np.flatnonzero(np.append(True, lcp < length))
        )
        is_first[min_starts[:-1]], pending = True, min_starts[-1]
    is_first[pending] = True
    return is_first[:sentinel]


def _keep_first_occurrences(length: int, block: Block) -> Columns:
    data, offsets = flatten_strings(block.rows["text"])
    is_duplicate = covered(len(data), *_find_chunks(block, length)[:2])
    is_duplicate &= ~covered(
        len(data),
        unpack_messages(block.mail, "first"),
        unpack_messages(block.mail, "end"),
    )
    starts, ends = find_true_runs(is_duplicate)
    ends += length - 1
    # Merge runs of windows into one span where their bytes touch or overlap within a document.
    rows = np.searchsorted(offsets, starts, "right") - 1
    is_span_start = run_start_mask(rows) | (starts > np.roll(ends, 1))
    rows = rows[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    sizes = np.diff(offsets)
    n_removed = np.bincount(rows, ends - starts, len(sizes)).astype(np.int64)
    return {
        "doc_id": block.rows["doc_id"],
        "n_bytes": sizes,
        "n_removed": n_removed,
        "n_spans": np.bincount(rows, minlength=len(sizes)),
        "kept": to_binary_array(
            lengths_to_offsets(sizes - n_removed),
            data[~covered(len(data), starts, ends)],
        ),
    }
