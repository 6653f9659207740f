"""Reassign the surrogate keys of the model tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellfield.model import FOREIGN_KEYS, LINK_TABLES, MODEL_TABLES, conform_to_schema
from wellfield.operators.frames import union_all
from wellfield.operators.lookup import lookup
from wellfield.operators.numbering import number_rows
from wellfield.plans.migration.rows import NEXT_KEY
from wellfield.sources.store import Store
from wellfield.sources.tables import Source, open_tables


def assign_shared_keys(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Assign all model rows new keys from one gapless sequence, and remap the foreign keys.

    Keys start at 1, ordered by table load order and then by old key, so the job is idempotent.
    This resolves key collisions between tables. Duplicate rows are written once, and dangling
    foreign keys become null. Returns the mapping from old to new keys.
    """
    tables = open_tables(spark, source)
    old_keys = union_all(
        tables[name].selectExpr(
            f"{load_order} AS place", f"'{name}' AS table_name", "t_id AS old_id"
        )
        for load_order, name in enumerate(MODEL_TABLES)
    )
    numbered = number_rows(old_keys.distinct().orderBy("place", "old_id"), "number")
    key_mapping = numbered.rows.selectExpr(
        "table_name", "old_id", "number + 1 AS new_id"
    )
    tables_to_deduplicate = {link.name for link in LINK_TABLES.values()}

    def remap_keys(name: str) -> DataFrame:
        source_df = tables[name]
        df = (
            source_df.dropDuplicates(["t_id"])
            if name in tables_to_deduplicate
            else source_df
        )
        for column, key_table in {"t_id": name, **FOREIGN_KEYS.get(name, {})}.items():
            new_keys = key_mapping.filter(f"table_name = '{key_table}'")
            new_keys = new_keys.selectExpr(f"old_id AS {column}", "new_id")
            df = lookup(df, new_keys, column, "left", keys_like=source_df)
            df = df.drop(column).withColumnRenamed("new_id", column)
        return conform_to_schema(df, name)

    with Store(spark, target).transaction() as txn:
        txn.replace_all(
            {"key_mapping": key_mapping, **{n: remap_keys(n) for n in MODEL_TABLES}}
        )
        txn.notes[NEXT_KEY] = numbered.total + 1
    return txn["key_mapping"]
