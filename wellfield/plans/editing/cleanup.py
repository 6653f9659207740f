"""Clean up the broken links, duplicates and unreferenced rows that accumulate through editing.

Each job writes the changed tables and an audit log of removed rows in one commit. Use the source
store as the target to edit in place.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from wellfield.functions.text import fingerprint
from wellfield.model import FOREIGN_KEYS, conform_to_schema
from wellfield.operators.frames import run_concurrently, count_by_key, union_all
from wellfield.operators.lookup import lookup
from wellfield.plans.quality.structure import with_dangling_flag
from wellfield.sources.scratch import checkpoint
from wellfield.sources.store import Store, replace_tables
from wellfield.sources.tables import Source, Tables, open_tables

ASSOCIATION_TABLES = ("zone_document", "site_document", "document_hint")

# Documents with a URL are duplicates if they match on all of these columns.
DOCUMENT_DEDUP_COLUMNS = (
    "art",
    "titel",
    "offiziellertitel",
    "offiziellenr",
    "publiziertab",
    "textimweb",
)

# Tables whose rows exist only to be referenced, mapped to the date column in the purge report.
PURGE_DATE_COLUMNS = {
    "legal_status": "rechtskraftdatum",
    "legal_document": "publiziertab",
}


def clean_links(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Keep one copy of each link and hint with valid foreign keys; quarantine the rest with a reason.

    Returns the outcome of every key: null_end, dangling, repeat or kept.
    """
    tables = open_tables(spark, source)
    classified_tables = run_concurrently(
        {name: partial(_with_outcome, tables, name) for name in ASSOCIATION_TABLES}
    )
    outcomes = union_all(
        df.toDF("t_id", "first_end", "second_end", "outcome", "copies").selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name, df in classified_tables.items()
    )
    cleaned_tables = {
        name: conform_to_schema(df.filter("outcome = 'kept'"), name)
        for name, df in classified_tables.items()
    }
    replace_tables(
        spark,
        target,
        {**cleaned_tables, "rejected_link": outcomes.filter("outcome != 'kept'")},
    )
    return outcomes.select("table_name", "t_id", "outcome", "copies")


def _with_outcome(tables: Tables, name: str) -> DataFrame:
    left_fk, right_fk = FOREIGN_KEYS[name]
    first_ids = tables[name].groupBy(left_fk, right_fk).agg(F.min("t_id").alias("t_id"))
    outcome_sql = f"""
        CASE WHEN {left_fk} IS NULL OR {right_fk} IS NULL THEN 'null_end'
             WHEN dangling THEN 'dangling'
             WHEN is_first IS NULL THEN 'repeat'
             ELSE 'kept' END"""
    return checkpoint(
        with_dangling_flag(tables, name)
        .groupBy("t_id")
        .agg(
            expr("count(*) AS copies"),
            *(F.max(c).alias(c) for c in (left_fk, right_fk, "dangling")),
        )
        .join(first_ids.selectExpr("t_id", "true AS is_first"), "t_id", "left")
        .selectExpr("t_id", left_fk, right_fk, f"{outcome_sql} AS outcome", "copies")
    )


def merge_duplicate_documents(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge duplicate documents into the one with the lowest key, and remap links and hints to it.

    Returns each surviving document with the number of documents merged into it and the number of
    zones and sites now linked to it.
    """
    tables = open_tables(spark, source)
    dedup_key = fingerprint(f"to_json(struct({', '.join(DOCUMENT_DEDUP_COLUMNS)}))")
    candidates = tables["legal_document"].filter("textimweb IS NOT NULL")
    candidates = candidates.selectExpr("t_id AS removed_id", f"{dedup_key} AS identity")
    groups = candidates.groupBy("identity").agg(
        expr("min(removed_id) AS surviving_id"), expr("count(*) AS members")
    )
    id_mapping = lookup(candidates, groups.filter("members > 1"), "identity")
    id_mapping = id_mapping.select("removed_id", "surviving_id").filter(
        "removed_id != surviving_id"
    )

    with Store(spark, target).transaction() as txn:
        txn.replace("merged_document", id_mapping)
        id_mapping = txn["merged_document"]
        removed_ids = id_mapping.selectExpr("removed_id AS t_id")
        surviving_documents = tables["legal_document"].join(
            removed_ids, "t_id", "left_anti"
        )
        remapped_tables = {
            name: _remap_foreign_keys(tables[name], name, id_mapping)
            for name in ASSOCIATION_TABLES
        }
        txn.replace_all({"legal_document": surviving_documents, **remapped_tables})

    count_inputs = {
        "survives": txn["legal_document"],
        "merged": id_mapping.selectExpr("surviving_id AS t_id"),
        "zones": txn["zone_document"].dropna().selectExpr("rechtsvorschrift AS t_id"),
        "sites": txn["site_document"].dropna().selectExpr("rechtsvorschrift AS t_id"),
    }
    return count_by_key("t_id", count_inputs).filter("survives > 0").drop("survives")


def _remap_foreign_keys(
    source_df: DataFrame, name: str, id_mapping: DataFrame
) -> DataFrame:
    df = source_df
    for column, parent in FOREIGN_KEYS[name].items():
        if parent == "legal_document":
            df = lookup(
                df,
                id_mapping.toDF(column, "survivor"),
                column,
                "left",
                keys_like=source_df,
            )
            df = df.withColumn(column, coalesce("survivor", column)).drop("survivor")
    return conform_to_schema(
        df.groupBy(*FOREIGN_KEYS[name]).agg(F.min("t_id").alias("t_id")), name
    )


def purge_unused_rows(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete unreferenced statuses and documents, and return the deleted keys."""
    tables = open_tables(spark, source)

    def find_unreferenced_rows(name: str, date_column: str) -> DataFrame:
        referenced_ids = union_all(
            tables[child].selectExpr(f"{column} AS t_id")
            for child, foreign_keys in FOREIGN_KEYS.items()
            for column, parent in foreign_keys.items()
            if parent == name
        )
        unreferenced = tables[name].join(referenced_ids.distinct(), "t_id", "left_anti")
        return unreferenced.selectExpr(
            f"'{name}' AS table_name", "t_id", f"{date_column} AS legal_date"
        )

    with Store(spark, target).transaction() as txn:
        txn.replace(
            "purged_row",
            union_all(
                find_unreferenced_rows(*item) for item in PURGE_DATE_COLUMNS.items()
            ),
        )
        purged = txn["purged_row"]
        txn.replace_all(
            {
                name: tables[name].join(
                    purged.filter(f"table_name = '{name}'"), "t_id", "left_anti"
                )
                for name in PURGE_DATE_COLUMNS
            }
        )
    return purged
