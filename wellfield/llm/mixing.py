"""Mix sources by target weight into blocks with a fixed word count. Runs entirely in the JVM.

Each source's documents are concatenated and split into blocks. Every output shard samples a block
count per source, and blocks are assigned in a pseudorandom order that changes every epoch. Only
the final step needs the texts, which it joins to the blocks by index.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from wellfield.llm.kernels.words import WORD_REGEX
from wellfield.llm.staging import with_running_total, stage_dataframe
from wellfield.operators.lookup import lookup
from wellfield.operators.numbering import number_rows

_SHUFFLE_ROUNDS = 32
_TICKETS_PER_CELL = 256


class MixConfig(NamedTuple):
    """Configuration for source mixing.

    ``weights`` are assigned round-robin to the sources, sorted by code point with null last. The
    total word budget is ``ratio`` times the corpus size. Each source is capped at ``max_epochs``
    times its own size, and any excess is redistributed by weight.
    """

    weights: Sequence[float] = (3, 1, 2)
    ratio: float = 1.5
    max_epochs: int = 2
    block_words: int = 512
    shard_blocks: int = 16_384
    seed: int = 0


class _MixPlan(NamedTuple):
    """Input rows, their offsets within each source, and sampled word ranges, keyed by ``row``."""

    rows: DataFrame
    placed: DataFrame
    pieces: DataFrame


def mix_report(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return sampling statistics for each input row.

    The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
    Sizes are word counts, zero for null text. ``taken`` counts the document's words in the output
    of `build_training_blocks`, including repeats, and sums to the rounded ``target`` per source.
    Null is treated as a regular source, and duplicate rows as separate documents. The result
    depends only on the rows and the config, not on row order or partitioning.
    """
    plan = _plan_mix(docs, config)
    sampled_counts = (
        _pack_blocks(docs, plan, config)
        .selectExpr("inline(arrays_zip(rows, word_counts)) AS (row, words)")
        .groupBy("row")
        .agg(F.sum("words").alias("taken"))
    )
    return plan.placed.join(sampled_counts, "row", "left").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "source",
    )


def mix_documents(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the mix described by `mix_report` as ``docs`` rows, one per sampled document and epoch.

    If an epoch samples only some of a document's blocks, the text contains only the sampled words,
    joined by single spaces. Documents with no words are never sampled.
    """
    plan = _plan_mix(docs, config, struct("*").alias("document"))
    samples = (
        plan.pieces.repartition("row")
        .groupBy("row", "epoch")
        .agg(
            expr("sum(length) AS taken"),
            expr("collect_list(struct(skip, length)) AS cuts"),
        )
        .groupBy("row")
        .agg(expr("collect_list(struct(taken, sort_array(cuts) AS cuts)) AS takes"))
    )
    words = regexp_extract_all("document.text", lit(WORD_REGEX), 0)
    sliced_text = "concat_ws(' ', flatten(transform(cuts, c -> slice(words, c.skip + 1, c.length))))"
    return (
        plan.rows.join(samples, "row")
        .selectExpr("document", "size", "inline(takes)")
        .withColumn("words", _evaluate_once(when(expr("taken < size"), words)))
        .withColumn("text", expr(f"if(taken = size, document.text, {sliced_text})"))
        .select(col("document").withField("text", col("text")).alias("document"))
        .select("document.*")
    )


def build_training_blocks(
    docs: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the mix described by `mix_report` as training blocks.

    Each row has a ``shard``, a ``slot`` within that shard, a ``source``, an ``epoch``, a ``block``
    index, its ``words``, the contributing ``doc_ids`` and their ``word_counts``. Only the last
    block of a source's epoch can be partial. ``docs`` is read twice to avoid materializing the
    texts; the job fails if a sampled document changes between reads.
    """
    return _pack_blocks(docs, _plan_mix(docs, config), config).drop("rows")


def permute_index(index: str, size: str, *key_exprs: str) -> str:
    """Build SQL for a pseudorandom permutation of ``[0, size)`` using the swap-or-not shuffle.

    Each round pairs every index with its reflection about a random pivot, and a hash shared by the
    pair decides whether they swap. This needs no lookup table and works for any size.
    """
    keys = ", ".join(key_exprs)
    partner = f"pmod(pmod(xxhash64({keys}, turn), {size}) - x, {size})"
    swap_expr = f"if(xxhash64({keys}, turn, greatest(x, {partner})) < 0, {partner}, x)"
    return f"aggregate(sequence(1, {_SHUFFLE_ROUNDS}), bigint({index}), (x, turn) -> {swap_expr})"


def _evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that the optimizer does not inline it into a lambda."""
    return explode(array(value))


def _text_or_empty() -> Column:
    return expr("coalesce(string(text), '')")


def _identity_columns() -> dict[str, Column]:
    """Return columns that identify a document across reads. Exact duplicates share an identity."""
    return {
        # Non-null key that preserves source order, with the null source last.
        "source_key": expr("coalesce(concat('+', source), '-')"),
        "doc_id": expr("bigint(doc_id)"),
        "fingerprint": xxhash64(_text_or_empty()),
    }


def _build_join_key(source_key: Column, doc_id: Column, fingerprint: Column) -> Column:
    """Concatenate `_identity_columns` into a string join key.

    A struct key or a null-safe join would shuffle the texts again.
    """
    doc_id_str = coalesce(doc_id.cast("string"), lit(""))
    return concat_ws(":", fingerprint, doc_id_str, source_key).alias("key")


def _pack_blocks(docs: DataFrame, plan: _MixPlan, config: MixConfig) -> DataFrame:
    """Assemble the blocks for `build_training_blocks`, with their input row IDs in ``rows``."""
    block_cols = ("source_index", "block")
    identity_cols = _identity_columns()
    texts = docs.select(
        _build_join_key(**identity_cols), _text_or_empty().alias("text")
    ).dropDuplicates(["key"])
    join_keys = plan.rows.select(
        "row", "doc_id", "source", _build_join_key(*map(col, identity_cols))
    )
    order_by = f"xxhash64(source_index, epoch, block, {config.seed}), source_index, epoch, block"
    slot = expr(f"dense_rank() OVER (PARTITION BY shard ORDER BY {order_by}) - 1")
    samples = (
        plan.pieces.withColumn("slot", slot)
        .repartition("row")
        .groupBy("row", *block_cols, "place", "skip")
        .agg(expr("collect_list(struct(shard, slot, epoch, length)) AS uses"))
        .groupBy("row")
        .agg(collect_list(struct(*block_cols, "place", "skip", "uses")).alias("takes"))
        .join(join_keys, "row")
    )
    text = coalesce("text", raise_error("the documents changed while they were mixed"))
    # Shuffle each segment once for all epochs, as a string, which is much smaller than an array.
    segment_text = (
        "array_join(slice(words, take.skip + 1, array_max(take.uses.length)), ' ')"
    )
    segments_expr = f"transform(takes, take -> struct(take, {segment_text}))"
    return (
        samples.join(texts.hint("merge"), "key", "left")
        .withColumn(
            "words", _evaluate_once(regexp_extract_all(text, lit(WORD_REGEX), 0))
        )
        .selectExpr(
            "row", "doc_id", "source", f"inline({segments_expr}) AS (take, text)"
        )
        .select("row", "doc_id", "source", "take.*", "text")
        .repartition(*block_cols)
        .selectExpr("*", "inline(uses)")
        .withColumn("text", expr("substring_index(text, ' ', length)"))
        .groupBy(*block_cols, "shard", "slot", "epoch", "source")
        .agg(
            expr("sort_array(collect_list(struct(place, row, doc_id, text))) AS pieces")
        )
        .withColumn("parts", expr("transform(pieces, piece -> split(piece.text, ' '))"))
        .selectExpr(
            "shard",
            "slot",
            "source",
            "epoch",
            "block",
            "flatten(parts) AS words",
            "pieces.doc_id AS doc_ids",
            "transform(parts, part -> size(part)) AS word_counts",
            "pieces.row AS rows",
        )
    )


def _plan_mix(
    docs: DataFrame, config: MixConfig, *passthrough_cols: Column
) -> _MixPlan:
    if min(config.weights) <= 0:
        raise ValueError("weights must be positive")
    rows = stage_dataframe(
        docs.select(
            monotonically_increasing_id().alias("row"),
            *(column.alias(name) for name, column in _identity_columns().items()),
            expr("string(source) AS source"),
            regexp_count(_text_or_empty(), lit(WORD_REGEX))
            .cast("bigint")
            .alias("size"),
            *passthrough_cols,
        )
    )
    sources = _compute_source_targets(rows, config)
    sort_cols = ("source_key", "doc_id", "fingerprint", "row")
    global_offsets, _ = with_running_total(
        rows.select(*sort_cols, "source", "size"), sort_cols, "size", "begin"
    )
    doc_offsets = stage_dataframe(
        lookup(global_offsets, sources, "source_key", keys_like=rows)
        .withColumn("begin", expr("begin - source_begin"))
        .drop("source_key", "source_begin", "fingerprint")
    )

    block_size = config.block_words
    spanned_blocks = f"explode(sequence(begin DIV {block_size}, (begin + size - 1) DIV {block_size}))"
    segments = (
        doc_offsets.filter("size > 0")
        .selectExpr(
            "row", "source_index", "begin", "size", f"{spanned_blocks} AS block"
        )
        .join(_assign_shard_slots(sources, config), ["source_index", "block"])
        .withColumn("place", expr(f"greatest(begin, block * {block_size})"))
        .withColumn("skip", expr("int(place - begin)"))
        .withColumn(
            "length",
            expr(f"int(least(begin + size, block * {block_size} + filled) - place)"),
        )
        .filter("length > 0")
        .drop("begin", "size", "filled")
    )
    return _MixPlan(rows, doc_offsets, segments)


def _compute_source_targets(rows: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per source with its target word count, computed by water-filling.

    The words per unit of weight increase until no additional source reaches its epoch cap.
    """
    sizes = stage_dataframe(
        rows.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    )
    source_offsets, total_words = with_running_total(
        sizes, ["source_key"], "source_size", "source_begin"
    )
    weights = lit([float(weight) for weight in config.weights])
    weight = weights[(col("source_index") % len(config.weights)).cast("int")]
    sources = number_rows(source_offsets.orderBy("source_key"), "source_index").rows
    max_words = col("source_size") * config.max_epochs

    scale = 0.0
    while True:
        is_capped = max_words < weight * scale
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, max_words)), F.sum(when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (
                next_scale := (config.ratio * total_words - (capped_words or 0))
                / uncapped_weight
            )
            <= scale
        ):
            return sources.withColumn("target", least(weight * scale, max_words))
        scale = next_scale


def _assign_shard_slots(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return each sampled block's shard, source, epoch, index and word count (``filled``)."""
    block_size = config.block_words
    quotas = (
        sources.selectExpr(
            "source_index", "source_size", "bigint(round(target)) AS wanted"
        )
        .filter("wanted > 0")
        .withColumn(
            "per_epoch", expr(f"(source_size + {block_size - 1}) DIV {block_size}")
        )
        .withColumn(
            "beyond",
            expr(f"(wanted % source_size + {block_size - 1}) DIV {block_size}"),
        )
        .withColumn("quota", expr("wanted DIV source_size * per_epoch + beyond"))
    )
    # Scale the running totals so that each source's sampled counts sum exactly to its quota.
    running_total = "sum(count) OVER (PARTITION BY source_index ORDER BY shard)"
    scale = "CAST(quota AS decimal(18)) DIV sum(count) OVER (PARTITION BY source_index)"
    shard_ranges = (
        _sample_shard_counts(quotas, config)
        .join(quotas, "source_index")
        .selectExpr(
            "*",
            f"({running_total} - count) * {scale} AS low",
            f"{running_total} * {scale} AS high",
        )
    )
    # Keep a source's partial block last in each epoch so that the sampled word count is exact.
    num_full_blocks = f"source_size DIV {block_size}"
    permuted_index = permute_index(
        "nth", num_full_blocks, "source_index", "epoch", str(config.seed)
    )
    remaining_words = (
        f"least(source_size, wanted - epoch * source_size) - nth * {block_size}"
    )
    num_partitions = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stage_dataframe(
        shard_ranges.filter("high > low")
        .repartition(num_partitions, "source_index", "shard")
        .withColumn("slot", expr("explode(sequence(low, high - 1))"))
        .selectExpr("*", "slot DIV per_epoch AS epoch", "slot % per_epoch AS nth")
        .selectExpr(
            "shard",
            "source_index",
            "epoch",
            f"if(nth < {num_full_blocks}, {permuted_index}, nth) AS block",
            f"least({block_size}, {remaining_words}) AS filled",
        )
    )


def _sample_shard_counts(quotas: DataFrame, config: MixConfig) -> DataFrame:
    """Sample multinomial block counts per shard and source.

    Each source owns one ticket per block of its quota, and each shard slot samples a ticket with
    replacement. Every source gets one extra draw so that even the smallest is assigned a shard.
    """
    ticket_ranges, total_blocks = with_running_total(
        quotas, ["source_index"], "quota", "first_ticket"
    )
    cell_size, seed = _TICKETS_PER_CELL, config.seed
    spanned_cells = f"sequence(first_ticket DIV {cell_size}, (first_ticket + quota - 1) DIV {cell_size})"
    draws = (
        quotas.sparkSession.range(total_blocks)
        .selectExpr("id", f"pmod(xxhash64(id, {seed}), {total_blocks}) AS ticket")
        .withColumn("cell", expr(f"ticket DIV {cell_size}"))
        .join(
            ticket_ranges.withColumn("cell", expr(f"explode({spanned_cells})")), "cell"
        )
        .filter("ticket >= first_ticket AND ticket < first_ticket + quota")
        .select("source_index", "id")
    )
    extra_draws = quotas.selectExpr(
        "source_index", f"pmod(xxhash64(source_index, {seed}), {total_blocks}) id"
    )
    shard = expr(f"id DIV {config.shard_blocks} AS shard")
    return draws.union(extra_draws).groupBy("source_index", shard).count()
