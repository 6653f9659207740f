"""Write streams to a store with exactly-once semantics.

Jobs keep their keyed state in Spark's state store. A micro-batch only writes to the target store
and never reads the output of earlier batches, so its cost does not grow with the stream's length.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wellfield.operators.frames import checksum
from wellfield.sources.scratch import checkpoint, temporary_checkpoints
from wellfield.sources.store import Snapshot, Store, Transaction
from wellfield.sources.tables import Source, Tables, open_tables

BACKFILL_BATCHES = 3
LAST_BATCH = "last_batch"

AVAILABLE_NOW_TRIGGER = {"availableNow": True}
Trigger = Mapping[str, object]


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files arriving in ``path`` as a streaming DataFrame."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def start(
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, Transaction], None],
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch and commit its writes together with the batch ID.

    On restart, Spark may replay the last batch; the stored ID shows whether it was committed.
    The streaming checkpoint is kept in the store, so starting on the same store resumes the query,
    and each store supports only one streaming job.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_checkpoints(store.spark):
            # Evaluating a batch updates Spark's state, so materialize it once even if skipped.
            batch_df = checkpoint(batch_df, store.spark)
            txn = store.begin()
            if batch_id > txn.notes.get(LAST_BATCH, -1):
                txn.notes[LAST_BATCH] = batch_id
                process_batch(batch_df, txn)
                txn.commit()

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    with _default_state_configs(store.spark):
        return writer.option("checkpointLocation", store.folder / "_stream").start()


@contextmanager
def _default_state_configs(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs that a query locks in on its first start."""
    prefix = "spark.sql.streaming.stateStore"
    defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        # State grows with the data, so use RocksDB to keep it on disk rather than on the heap.
        f"{prefix}.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        f"{prefix}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def replay_as_streams(
    store: Store, tables: Tables, num_batches: int = BACKFILL_BATCHES
) -> Tables:
    """Replay static tables as streams, splitting their rows across several micro-batches.

    Rows are hash-partitioned by their first column and staged once, so a restarted backfill resumes
    with the unread files. Raises ``ValueError`` if a table is new or has changed since staging.
    """
    staging_store = Store(store.spark, store.folder / "feed")
    if existing_snapshot := staging_store.snapshot():
        for name, df in tables.items():
            if name not in existing_snapshot or checksum(
                existing_snapshot[name]
            ) != checksum(df):
                raise ValueError(
                    f"{name} is not what this target was fed with; use a new target"
                )
    else:
        repartitioned_tables = {
            name: df.repartition(
                max(df.rdd.getNumPartitions(), 1) * num_batches, df.columns[0]
            )
            for name, df in tables.items()
        }
        with staging_store.transaction() as txn:
            txn.replace_all(repartitioned_tables)
    staged_snapshot = staging_store.snapshot()
    return {
        name: read_parquet_stream(
            store.spark,
            staged_snapshot.locations(name)[0],
            df.schema,
            math.ceil(len(df.inputFiles()) / num_batches),
        )
        for name, df in staged_snapshot.items()
    }


def backfill(
    spark: SparkSession,
    source: Source,
    target: str | None,
    table_names: Iterable[str],
    start_job: Callable[[Tables, Store], StreamingQuery],
) -> Snapshot:
    """Replay the named tables through a streaming job and return a snapshot of its output."""
    tables = open_tables(spark, source)
    store = Store(spark, target)
    start_job(
        replay_as_streams(store, {name: tables[name] for name in table_names}), store
    ).awaitTermination()
    return store.snapshot()
