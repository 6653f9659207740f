"""Checkpoint intermediate results to shared storage, so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from wellfield.sources.folder import HadoopFolder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_PROCESS_CHECKPOINT_FOLDER = f"checkpoints-{uuid.uuid4().hex}"

# Relative to the shared folder: the parent path for new checkpoints and the path of each live one.
_checkpoint_scope: ContextVar[str] = ContextVar(
    "checkpoint_scope", default=_PROCESS_CHECKPOINT_FOLDER
)
_checkpoint_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    current_dir = sc.getCheckpointDir()
    if current_dir and (
        not configured_dir
        or current_dir.startswith(HadoopFolder(spark, configured_dir).uri)
    ):
        return current_dir
    if not configured_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(configured_dir or _temporary_folder())
    return sc.getCheckpointDir()


def _temporary_folder() -> str:
    folder = tempfile.mkdtemp(prefix="wellfield-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/work-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared folder, truncating its lineage.

    Unlike an RDD checkpoint, Parquet supports column pruning and gives the planner the actual size,
    so later broadcast decisions do not rely on estimates. The result is read back in the ``spark``
    session, if given.
    """
    spark = spark or df.sparkSession
    relative_path = f"{_checkpoint_scope.get()}/{uuid.uuid4().hex}"
    location = f"{get_shared_folder(spark)}/{relative_path}"
    df.write.parquet(location)
    checkpointed_df = spark.read.schema(df.schema).parquet(location)
    _checkpoint_folders[checkpointed_df] = relative_path
    return checkpointed_df


def checkpoint_with_aggregate(
    df: DataFrame, aggregate_sql: str
) -> tuple[DataFrame, Any]:
    """Checkpoint ``df`` and evaluate an SQL aggregate over its rows in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(observation, expr(f"{aggregate_sql} AS value"))
    )
    return checkpointed_df, observation.get["value"]


def depends_on_checkpoints(df: DataFrame) -> bool:
    """Return whether ``df`` reads from a checkpoint written by this process."""
    return any(_PROCESS_CHECKPOINT_FOLDER in file for file in df.inputFiles())


def release_checkpoints(*dfs: DataFrame | None) -> None:
    """Delete checkpoints that are no longer needed, ignoring arguments that are not checkpoints."""
    for df in dfs:
        if df in _checkpoint_folders:
            spark = df.sparkSession
            HadoopFolder(spark, get_shared_folder(spark)).remove(
                _checkpoint_folders.pop(df)
            )


@contextmanager
def temporary_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Delete the checkpoints created inside the ``with`` block when it exits."""
    scope = f"{_checkpoint_scope.get()}/{uuid.uuid4().hex}"
    token = _checkpoint_scope.set(scope)
    try:
        yield
    finally:
        # A block that never exits is finalized at interpreter shutdown, outside its own context.
        if _checkpoint_scope.get() == scope:
            _checkpoint_scope.reset(token)
            HadoopFolder(spark, get_shared_folder(spark)).remove(scope)


def discard_checkpoints(spark: SparkSession) -> None:
    """Delete all checkpoints written by this process, invalidating DataFrames that read them."""
    HadoopFolder(spark, get_shared_folder(spark)).remove(_PROCESS_CHECKPOINT_FOLDER)
