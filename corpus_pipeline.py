"""Convert raw documents to token files: ``python corpus_pipeline.py TABLES TARGET``.

Each stage consumes the full output of the previous stage, and all but the last preserve the input
columns. ``sf_dir`` is the directory containing ``documents.parquet`` and ``benchmark.parquet``.

The first stage drops rows with null or empty text, and the second drops duplicate rows. Nulls in
other columns and extra columns of any name are passed through. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from contextlib import ExitStack
from contextvars import copy_context
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wellfield.llm.decontamination import drop_contaminated
from wellfield.llm.language import filter_by_language_score, train_language_model
from wellfield.llm.mixing import mix_documents
from wellfield.llm.near_copies import drop_near_duplicates
from wellfield.llm.reports import encode_and_verify_tokens, held_out, read_table
from wellfield.llm.staging import short_lived_shuffles
from wellfield.session import build_session
from wellfield.sources.scratch import (
    new_scratch_folder,
    depends_on_checkpoints,
    temporary_checkpoints,
)

# Per-session cleanup callbacks for the checkpoints that earlier stages' results depend on.
_stage_cleanups: dict[SparkSession, ExitStack] = {}


def _with_stage_cleanup(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Release a stage's checkpoints once a later stage reads its input from written output.

    Some checkpoints are as large as the corpus and would otherwise accumulate across stages.
    """

    @wraps(function)
    def wrapper(
        spark: SparkSession, docs: DataFrame, sf_dir: str, **kwargs
    ) -> DataFrame:
        pending_cleanups = _stage_cleanups.setdefault(spark, ExitStack())
        if not depends_on_checkpoints(docs):
            pending_cleanups.close()
        context = copy_context()
        checkpoint_stack = ExitStack()
        context.run(checkpoint_stack.enter_context, temporary_checkpoints(spark))
        pending_cleanups.callback(context.run, checkpoint_stack.close)
        return context.run(function, spark, docs, sf_dir, **kwargs)

    return wrapper


@_with_stage_cleanup
def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or an ambiguous language; drop all if none is labeled."""
    return filter_by_language_score(
        docs, train_language_model(docs.filter(~held_out()))
    )


@_with_stage_cleanup
def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


@_with_stage_cleanup
def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark n-grams cover at least 5% of the words."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@_with_stage_cleanup
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so each source has its target share of the words."""
    mixed_docs = mix_documents(docs)
    if "n_chars" not in docs.columns:
        return mixed_docs
    return mixed_docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


@_with_stage_cleanup
def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write and read back token files, returning each document's location, length and checksum."""
    return encode_and_verify_tokens(docs, target)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_copies),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents and return the final stage's output.

    Each stage's output is written as Parquet to ``<target>/<stage name>``, and the token files to
    ``<target>/tokens``. ``target`` defaults to a new directory in the shared scratch space.
    """
    target = target or new_scratch_folder(spark)
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        stage_kwargs = {"target": f"{target}/tokens"} if stage is write_tokens else {}
        with temporary_checkpoints(spark):
            result = stage(spark, docs, sf_dir, **stage_kwargs)
            with short_lived_shuffles(spark):
                result.write.parquet(f"{target}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{target}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token files.")
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "target", help="new folder for the stages' results and the token files"
    )
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables, arguments.target).show()
