"""Find exact duplicate texts by most-significant-digit radix partitioning, without hash digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    substring,
)

from wellfield.llm.staging import stage_dataframe, stage_with_aggregate
from wellfield.operators.frames import union_all
from wellfield.operators.lookup import lookup
from wellfield.sources.scratch import release_checkpoints

# The radix digit width grows by this factor on each pass, up to a cap that bounds the key size.
_DIGIT_GROWTH_FACTOR = 16
_MAX_DIGIT_BYTES = 1 << 20

# Matches a run of ASCII whitespace that is not already a single space.
_IRREGULAR_WHITESPACE_REGEX = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def normalised_text() -> Column:
    """Collapse each run of ASCII whitespace in ``text`` to one space, treating null as empty."""
    return regexp_replace(
        expr("coalesce(string(text), '')"), _IRREGULAR_WHITESPACE_REGEX, " "
    )


def exact_copies(docs: DataFrame, *extra: Column, first_digit: int = 64) -> DataFrame:
    """Assign each row to a group of exact duplicates.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``extra`` expressions per row.
    Texts are compared by `normalised_text`; null and empty texts form one group. ``keep_id`` is the
    group's smallest ``doc_id``, and is null only if all its IDs are null. ``kept`` flags every row
    with that ID, so each occurrence of a repeated row is flagged and counted in ``group_size``.

    Each pass splits unresolved groups by the next bytes of their texts, starting with
    ``first_digit`` bytes. A group is resolved once it has one row or its texts are exhausted, so
    most texts need only a prefix comparison. Counts are pre-aggregated before the shuffle, and
    large groups are salted in the join.
    """
    pending_df = docs.select(
        struct(expr("bigint(doc_id) AS doc_id"), *extra).alias("carried"),
        lit(0).cast("bigint").alias("bucket"),
        normalised_text().cast("binary").alias("rest"),
    )
    resolved_dfs = []
    digit_bytes = first_digit
    has_pending = True
    while has_pending:
        split_df, has_pending = _split_buckets(pending_df, digit_bytes)
        resolved_dfs.append(
            split_df.filter("bucket IS NULL").select("carried", "keep_id", "group_size")
        )
        pending_df = split_df.filter("bucket IS NOT NULL").select(
            "carried", "bucket", "rest"
        )
        digit_bytes = min(digit_bytes * _DIGIT_GROWTH_FACTOR, _MAX_DIGIT_BYTES)
    passthrough = col("carried")
    return union_all(resolved_dfs).select(
        "carried.doc_id",
        "keep_id",
        "group_size",
        expr("carried.doc_id <=> keep_id AS kept"),
        *(
            passthrough[name].alias(name)
            for name in pending_df.schema["carried"].dataType.names[1:]
        ),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per `exact_copies` group, unchanged, choosing the smallest ``doc_id``."""
    candidates_df = exact_copies(docs, struct("*").alias("document")).filter("kept")
    duplicates_df = candidates_df.filter("group_size > 1").select(
        "document", "document.text"
    )
    deduplicated_df = duplicates_df.withColumn(
        "text", normalised_text()
    ).dropDuplicates(["text"])
    return (
        candidates_df.filter("group_size = 1")
        .select("document.*")
        .union(deduplicated_df.select("document.*"))
    )


def _split_buckets(df: DataFrame, digit_bytes: int) -> tuple[DataFrame, int]:
    """Split each bucket by the next ``digit_bytes`` bytes. Resolved rows get a null bucket."""
    keyed_df = df.withColumn("digit", substring("rest", 1, digit_bytes))
    groups_df = stage_dataframe(
        keyed_df.groupBy("bucket", "digit")
        .agg(F.min("carried.doc_id").alias("keep_id"), count("*").alias("group_size"))
        .filter("group_size > 1")
        .withColumn("child", monotonically_increasing_id())
    )
    is_pending = f"child IS NOT NULL AND length(digit) = {digit_bytes}"
    # Disable broadcast: digits with long common prefixes compress too well to estimate by file size.
    result = stage_with_aggregate(
        lookup(
            keyed_df, groups_df, ["bucket", "digit"], "left", may_broadcast=False
        ).selectExpr(
            "carried",
            "coalesce(keep_id, carried.doc_id) AS keep_id",
            "coalesce(group_size, 1) AS group_size",
            f"if({is_pending}, child, NULL) AS bucket",
            f"if({is_pending}, substring(rest, {digit_bytes + 1}), NULL) AS rest",
        ),
        "count(bucket)",
    )
    release_checkpoints(groups_df)
    return result
