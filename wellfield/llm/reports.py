"""One report per operator, computed on the ``documents`` table in a folder of Parquet tables.

Each report runs its operator with default parameters and replaces texts and lists with digests,
which keeps the output small and easy to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from wellfield.llm.credentials import CREDENTIAL_PATTERNS, scan_credentials
from wellfield.llm.decontamination import find_contamination
from wellfield.llm.exact_copies import exact_copies, normalised_text
from wellfield.llm.language import detect_language, train_language_model
from wellfield.llm.licenses import detect_licenses
from wellfield.llm.mixing import mix_report
from wellfield.llm.near_copies import near_copies
from wellfield.llm.repeated_bytes import remove_repeated_bytes
from wellfield.llm.repeated_words import remove_repeated_words
from wellfield.llm.token_files import read_token_files, write_token_files
from wellfield.sources.scratch import new_scratch_folder

DEFAULT_TOKENIZER = "word_bpe_49k.json"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% holdout split, by id hash. Null ids are never held out."""
    return expr("crc32(string(doc_id)) % 5 <=> 0")


def credential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's strong match counts by kind, their digest, and all detected spans."""
    strong_kinds = [pattern.name for pattern in CREDENTIAL_PATTERNS if pattern.strong]
    strong_spans = F.filter("spans", lambda span: span["kind"].isin(strong_kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return scan_credentials(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            expr(f"bigint(size(filter(spans, s -> s.kind = '{k}'))) AS n_{k}")
            for k in strong_kinds
        ),
        sha2(format_spans(strong_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        expr("bigint(size(filter(spans, s -> size(s.linked_to) > 0))) AS n_linked"),
    )


def repeated_word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words in duplicate 20-grams, and a digest of the rest."""
    deduplicated_df = remove_repeated_words(read_table(spark, data_dir))
    return deduplicated_df.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and whether it is the one to keep."""
    return near_copies(read_table(spark, data_dir))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's language, predicted by a model trained without the `held_out` split."""
    docs = read_table(spark, data_dir)
    model = train_language_model(docs.filter(~held_out()))
    return docs.select("doc_id", detect_language("text", model).alias("found")).select(
        "doc_id",
        held_out().alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        size("found.spans").alias("n_spans"),
    )


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes when sources are mixed to target weights."""
    return mix_report(read_table(spark, data_dir))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's highest-coverage license (null if no notice) and all its notices."""
    best_match = (
        "array_max(transform(found, n -> struct(n.coverage, -n.start, n.license)))"
    )
    formatted_notices = (
        "transform(found, n -> concat_ws(':', n.license, n.start, n.end))"
    )
    docs = read_table(spark, data_dir)
    return docs.select("doc_id", detect_licenses("text").alias("found")).selectExpr(
        "doc_id",
        f"{best_match}.license AS license",
        f"coalesce({best_match}.coverage, 0) AS coverage",
        "bigint(size(found)) AS n_notices",
        f"array_join({formatted_notices}, ',') AS notices",
    )


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files, then read them back and report on each document."""
    return encode_and_verify_tokens(read_table(spark, data_dir))


def encode_and_verify_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write token files, and read back each document's ``start``, ``n_tokens`` and ``ids_crc32``.

    By default, ``output_dir`` is a new folder in the shared scratch space, and the tokenizer is
    loaded from the directory in the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    output_dir = output_dir or new_scratch_folder(spark)
    if not tokenizer_file:
        tokenizer_dir = os.path.abspath(os.environ["TOKENIZER_DIR"])
        tokenizer_file = f"file://{tokenizer_dir}/{DEFAULT_TOKENIZER}"
    write_token_files(docs, output_dir, tokenizer_file)
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the ``benchmark`` table."""
    contamination_df = find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.selectExpr(
        "document.doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group. The digest is not used for grouping."""
    digest = sha2(normalised_text(), 256).alias("text_sha256")
    return exact_copies(read_table(spark, data_dir), digest)


def repeated_byte_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of bytes in duplicate 100-byte runs, and a digest of the rest."""
    deduplicated_df = remove_repeated_bytes(read_table(spark, data_dir))
    return deduplicated_df.withColumn("kept_sha256", sha2("kept", 256)).drop("kept")
