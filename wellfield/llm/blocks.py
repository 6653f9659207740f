"""Store a corpus as a table of compressed blocks, for operators that make multiple passes.

One row per word or byte would make every shuffle many times larger than the corpus. Instead, each
block emits *messages*: one row of packed arrays per destination ``address``. Spark groups the
messages by address, and the responses are routed back to the blocks as `Block.mail`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wellfield.llm.kernels.arrays import (
    to_binary_array,
    flatten_strings,
    run_start_mask,
)
from wellfield.llm.kernels.words import STEP_BYTES, iter_batch_slices
from wellfield.llm.staging import stage_with_aggregate

# The low bits of a row number hold the index within the block; the high bits hold the block number.
ROW_BITS = 20
_BLOCK_BITS = 20

# Each hash bucket receives roughly this many blocks' worth of keys.
_BLOCKS_PER_BUCKET = 3

# Message columns packed as 64-bit values. All others are truncated to their low 32 bits.
_WIDE_COLUMNS = ("name", "rank")

Columns = Mapping[str, Any]


class Block(NamedTuple):
    """A block loaded in a task, with its incoming messages and the number of hash buckets."""

    number: int
    rows: pa.RecordBatch
    mail: pa.Table | None
    buckets: int

    def row_numbers(self) -> np.ndarray:
        """Return row numbers that are unique within the corpus and stable across passes."""
        return (self.number << ROW_BITS) + np.arange(len(self.rows))

    def ranks(self) -> np.ndarray:
        """Return each row's ``doc_id`` as a sort key, with nulls last."""
        return self.rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to slots: a bucket ID in the high 32 bits and a fingerprint in the low 32."""
        return ((hashes >> 32) * self.buckets >> 32 << 32 | hashes & 0xFFFFFFFF).astype(
            np.int64
        )

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """Return an upper bound on each hash's corpus frequency, from `Blocks.census` messages."""
        slots = get_senders(self.mail, "low") << 32 | unpack_messages(self.mail, "low")
        indices = pc.index_in(self.slots(hashes), pa.array(slots)).fill_null(len(slots))
        return np.append(unpack_messages(self.mail, "count"), np.uint32(1)).take(
            indices.to_numpy()
        )


class Blocks(NamedTuple):
    """A ``(block, payload)`` table staged in shared storage, and its row count."""

    table: DataFrame
    size: int

    def visit(
        self,
        func: Callable[[Block], Columns],
        schema: StructType | str,
        messages: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block, cogrouped with any ``messages`` by their ``address``."""
        output_schema = arrow_schema(schema)
        num_buckets = self.size // _BLOCKS_PER_BUCKET + 1

        def process_block(block_row, received):
            with pa.ipc.open_stream(block_row["payload"][0].as_buffer()) as stream:
                rows = stream.read_next_batch()
            block = Block(block_row["block"][0].as_py(), rows, received, num_buckets)
            return pa.table(dict(func(block)), output_schema)

        def process_partition(batches):
            for batch in batches:
                for index in range(len(batch)):
                    yield from process_block(batch.slice(index, 1), None).to_batches()

        if messages is None:
            return self.table.mapInArrow(process_partition, schema)
        cogrouped = self.table.groupBy("block").cogroup(messages.groupBy("address"))
        return cogrouped.applyInArrow(process_block, schema)

    def census(
        self,
        get_hashes: Callable[[Block], np.ndarray],
        messages: DataFrame | None = None,
    ) -> tuple[DataFrame, bool]:
        """Count hashes across blocks. Return messages for `Block.counts` and a has-duplicates flag.

        Counts are pre-aggregated per block, so even a hot key adds only one entry per block to its
        bucket. Truncated hashes may collide, which can only overestimate a count.
        """

        def emit_partial_counts(block: Block) -> Columns:
            slots, counts = np.unique(
                block.slots(get_hashes(block)), return_counts=True
            )
            return build_messages(block.number, slots >> 32, low=slots, count=counts)

        schema = message_schema("low", "count")
        return stage_with_aggregate(
            process_messages(
                self.visit(emit_partial_counts, schema, messages), _sum_counts, schema
            ),
            "count(*) > 0",
        )


def write_blocks(
    df: DataFrame, by: str = "text", block_bytes: int = STEP_BYTES
) -> Blocks:
    """Stage ``df`` in blocks holding about ``block_bytes`` of column ``by``, without a shuffle."""

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch[by], block_bytes)
        )
        for block_id, chunk in enumerate(
            chunks, TaskContext.get().partitionId() << _BLOCK_BITS
        ):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, chunk.schema, options=options) as stream:
                stream.write(chunk)
            yield pa.record_batch(
                {"block": [block_id], "payload": [sink.getvalue().to_pybytes()]}
            )

    return Blocks(
        *stage_with_aggregate(
            df.mapInArrow(compress_partition, "block bigint, payload binary")
        )
    )


def message_schema(*columns: str) -> str:
    return ", ".join(
        ["address bigint", "sender bigint", *(f"{name} binary" for name in columns)]
    )


def build_messages(sender: int, address: np.ndarray, **columns: np.ndarray) -> Columns:
    """Pack column values into one message row per destination address."""
    is_sorted = np.all(address[:-1] <= address[1:])
    order = slice(None) if is_sorted else np.argsort(address, kind="stable")
    address = address[order]
    group_starts = np.flatnonzero(run_start_mask(address))
    packed = {
        name: to_binary_array(
            np.append(group_starts, len(address)),
            values.astype(_get_column_dtype(name))[order],
        )
        for name, values in columns.items()
    }
    return {
        "address": address[group_starts],
        "sender": np.full(len(group_starts), sender),
        **packed,
    }


def unpack_messages(received: pa.Table, column: str) -> np.ndarray:
    """Unpack a message column into a flat array, in message order."""
    return flatten_strings(received[column].combine_chunks())[0].view(
        _get_column_dtype(column)
    )


def process_messages(
    messages: DataFrame, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group messages by address and apply ``func`` to each group."""
    output_schema = arrow_schema(schema)
    return messages.groupBy("address").applyInArrow(
        lambda group: pa.table(func(group), output_schema), schema
    )


def get_senders(received: pa.Table, column: str) -> np.ndarray:
    """Return the sender of each packed value in a message column."""
    byte_lengths = pc.binary_length(received[column]).fill_null(0).to_numpy()
    return np.repeat(
        received["sender"].to_numpy(),
        byte_lengths // _get_column_dtype(column).itemsize,
    )


def arrow_schema(schema: StructType | str) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _get_column_dtype(column: str) -> np.dtype:
    return np.dtype("<i8" if column in _WIDE_COLUMNS else "<u4")


def _sum_counts(received: pa.Table) -> Columns:
    fingerprints = unpack_messages(received, "low")
    # Packing each value and its index into one integer and sorting is several times faster than argsort.
    packed = np.sort(
        fingerprints.astype(np.uint64) << 32
        | np.arange(len(fingerprints), dtype=np.uint64)
    )
    group_starts = np.flatnonzero(run_start_mask(packed >> 32))
    order = packed.astype(np.uint32)
    sums = np.add.reduceat(
        unpack_messages(received, "count").take(order), group_starts, dtype=np.int64
    )
    totals = np.empty(len(fingerprints), np.uint32)
    totals[order] = np.repeat(
        np.minimum(sums, 0xFFFFFFFF), np.diff(group_starts, append=len(fingerprints))
    )
    duplicates = np.flatnonzero(totals > 1)
    bucket = received["address"][0].as_py()
    block_ids = get_senders(received, "low")[duplicates]
    return build_messages(
        bucket, block_ids, low=fingerprints[duplicates], count=totals[duplicates]
    )
