"""Publish the model to the edit store."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from wellfield.model import FOREIGN_KEYS, MODEL_TABLES, SCHEMAS
from wellfield.operators.frames import stacked, union_all
from wellfield.operators.rules import RowRule, violations
from wellfield.plans.migration.rows import NEXT_KEY, ORIGINS
from wellfield.plans.quality.rulebook import MUNICIPALITY_NUMBER_RULE, rules_of_kind
from wellfield.sources.postgis import Database
from wellfield.sources.scratch import checkpoint
from wellfield.sources.store import Store, Transaction
from wellfield.sources.tables import Source, Tables, read_declared_tables

log = logging.getLogger(__name__)

_NOT_NULL = ("typ", "istaltrechtlich", "art", "titel", "publiziertab", "rechtsstatus")

# Constraints enforced by the edit store itself. They cannot be disabled.
CONSTRAINTS = (
    *(rule for rule in rules_of_kind("unique") if rule.column == "t_id"),
    *(
        RowRule(
            kind="required", table=table, column=column, holds=f"{column} IS NOT NULL"
        )
        for table in MODEL_TABLES
        for column in SCHEMAS[table].names
        if column in ("t_id", *_NOT_NULL, *FOREIGN_KEYS.get(table, {}))
    ),
    MUNICIPALITY_NUMBER_RULE,
    *rules_of_kind("target"),
)


def push_model(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Atomically overwrite the seven model tables in the edit store and report the next free key.

    Rows that editors add must get keys above all pushed keys, so the key sequence is set in the
    same commit. Returns one summary row per table, computed from the target.
    """
    tables = read_declared_tables(spark, source, MODEL_TABLES)
    with Store(spark, target).transaction() as txn:
        next_key = _replace_model(txn, tables)
    summary_df = union_all(
        txn[name].selectExpr(
            f"'{name}' AS table_name",
            f"{load_order} AS load_order",
            "count(*) AS row_count",
            f"{null_cells(tables[name])} AS null_cells",
            "max(t_id) AS max_id",
        )
        for load_order, name in enumerate(MODEL_TABLES, 1)
    )
    return summary_df.withColumn("next_key", lit(next_key).cast("bigint"))


def push_if_valid(
    spark: SparkSession,
    model: Source,
    target: str | None = None,
    report: str | None = None,
) -> DataFrame:
    """Push a model only if it satisfies the primary key, foreign key, not-null and range constraints.

    ``model`` and ``target`` may each be a folder or a database. The whole model is validated before
    any write. A rejected model leaves the target tables unchanged; the violations are written to
    ``refused_row`` in the store ``report``, by default the folder ``refused`` in the target.
    Returns the input and invalid row counts per table, and whether the model was ``accepted``.
    """
    tables, database = read_declared_tables(spark, model, MODEL_TABLES), Database.at(
        spark, target
    )
    if isinstance(model, Database) or Database.at(spark, model):
        # Checkpoint so that the validated rows are the ones pushed, even if the database changes.
        tables = {name: checkpoint(df) for name, df in tables.items()}
    violations_df = checkpoint(violations(spark, tables, CONSTRAINTS))
    is_valid = violations_df.isEmpty()
    if not is_valid:
        report_store = Store(
            spark, report or (None if database or not target else f"{target}/refused")
        )
        with report_store.transaction() as txn:
            txn.replace("refused_row", violations_df)
        log.warning(
            "the model is refused; its violations are in %s", report_store.folder.uri
        )
    elif database:
        database.replace_model(tables)
    else:
        with Store(spark, target).transaction() as txn:
            _replace_model(txn, tables)

    # Of the rows sharing a key, all but one count as invalid, or all if they violate another rule.
    invalid_counts_df = violations_df.groupBy("table_name", "t_id").agg(
        expr("coalesce(max(occurrences), 1) - int(every(rule = 'unique')) AS offending")
    )
    input_count_dfs = (
        tables[n].selectExpr(f"'{n}' table_name", "count(*) offered")
        for n in MODEL_TABLES
    )
    return (
        union_all([*input_count_dfs, invalid_counts_df], pad=True)
        .groupBy("table_name")
        .agg(
            F.sum("offered").alias("offered"),
            expr("coalesce(sum(offending), 0) AS offending"),
        )
        .withColumn("accepted", lit(is_valid))
    )


def _replace_model(txn: Transaction, tables: Tables) -> int | None:
    for name in reversed(MODEL_TABLES):
        txn.clear(name, tables[name].schema)
    for name in MODEL_TABLES:
        txn.append(name, tables[name])
    next_key = next_free_key(txn)
    txn.notes[NEXT_KEY] = 1 if next_key is None else next_key
    txn.notes.pop(ORIGINS, None)
    log.info("the key sequence must continue at %s", txn.notes[NEXT_KEY])
    return next_key


def next_free_key(tables: Tables) -> int | None:
    """Return the maximum key across the seven model tables plus one, or None if all are empty."""
    return (
        stacked(tables, MODEL_TABLES, "name", "t_id")
        .selectExpr("max(t_id) + 1")
        .first()[0]
    )


def null_cells(df: DataFrame) -> str:
    """Return a SQL aggregate expression that counts the nulls across all columns of ``df``."""
    return " + ".join(f"count_if({column} IS NULL)" for column in df.columns)
