"""Export and import INTERLIS transfers exchanged with the Confederation."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from wellfield import model
from wellfield.functions import rings
from wellfield.functions.area import common_area
from wellfield.functions.geometry import ring_area
from wellfield.functions.text import is_one_of, literal
from wellfield.model import FOREIGN_KEYS, LAYERS, MODEL_TABLES, SCHEMAS, TEXT, struct
from wellfield.operators.frames import (
    count_by_key,
    create_literal_df,
    stacked,
    union_all,
)
from wellfield.operators.lookup import lookup
from wellfield.operators.rules import ReferenceRule, RowRule, Rule, violations
from wellfield.plans.migration.rows import NEXT_KEY, ORIGINS
from wellfield.plans.quality.validation import load_enabled_rules
from wellfield.sources import interlis
from wellfield.sources.interlis_reader import read_objects, typed_columns
from wellfield.sources.scratch import checkpoint
from wellfield.sources.store import Store
from wellfield.sources.tables import Source, Tables, open_tables

log = logging.getLogger(__name__)

# Validation rules that apply to transfers in addition to the editing rules.
TRANSFER_RULES = (
    RowRule(
        kind="code_list",
        table="legal_document",
        column="kanton",
        holds=is_one_of("kanton", model.CANTON_CODES),
    ),
    *(
        RowRule(
            kind="characters",
            table=table,
            column=field.name,
            holds=f"NOT {field.name} RLIKE {literal(interlis.FORBIDDEN_CHARACTERS)}",
        )
        for table in MODEL_TABLES
        for field in SCHEMAS[table]
        if field.dataType == TEXT
    ),
)

# Relative tolerance for floating-point error in polygon areas.
_AREA_TOLERANCE = 1e-9

_LINK_TABLE_NAMES = [link.name for link in model.LINK_TABLES.values()]


def export_federal_transfer(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    config: str | None = None,
    valid_only: bool = False,
    compressed: bool = False,
) -> DataFrame:
    """Export the full model as an INTERLIS transfer and report whether it is deliverable.

    All rows are written, with link rows deduplicated; the part files of ``transfer`` form the XTF
    document. Validation runs on the data as exported, with coordinates rounded to millimetres. It
    covers the rules enabled in the ``config`` file, canton codes, allowed XML characters, and
    polygon rings and holes. Violations are written to ``violation``. Any hard violation sets the
    verdict in the target's metadata to ``failed`` and makes the transfer undeliverable.

    With ``valid_only``, rows with a hard violation are excluded instead, along with all rows that
    reference an excluded or missing row. With ``compressed``, the part files form the same document
    in gzip format. Returns the written, withheld and faulty row counts per table, and the verdict.
    """
    tables = _normalise_for_transfer(open_tables(spark, source))
    violations_df = violations(
        spark, tables, [*load_enabled_rules(spark, config), *TRANSFER_RULES]
    )
    with Store(spark, target).transaction() as txn:
        txn.replace("violation", violations_df.unionByName(_polygon_violations(tables)))
        invalid_keys_df = (
            txn["violation"].filter("severity = 'hard'").select("table_name", "t_id")
        )
        output_tables = (
            _drop_invalid_rows(tables, invalid_keys_df) if valid_only else tables
        )
        interlis.write_transfer(txn, "transfer", output_tables, compressed)
        is_deliverable = valid_only or invalid_keys_df.isEmpty()
        txn.notes["verdict"] = "passed" if is_deliverable else "failed"
    log.info("the validation of the transfer %s", txn.notes["verdict"])

    count_inputs = {
        "listed": _table_names(spark),
        "offered": stacked(tables, MODEL_TABLES, "table_name"),
        "written": stacked(output_tables, MODEL_TABLES, "table_name"),
        "faulty": invalid_keys_df.distinct(),
    }
    return count_by_key("table_name", count_inputs).selectExpr(
        "table_name",
        "written",
        "offered - written AS withheld",
        "faulty",
        f"{is_deliverable} AS deliverable",
    )


def import_transfer(
    spark: SparkSession, transfer: str, target: str | None = None
) -> DataFrame:
    """Load the seven model tables from an INTERLIS transfer, assigning new surrogate keys.

    ``transfer`` is an XTF file, a directory of part files, or the target of
    `export_federal_transfer`. Foreign keys are remapped, or set to null if the referenced object
    is missing. The ``transfer_id`` table maps each new key to its transfer ID. Malformed XML, a
    different model or a duplicate ID aborts the import. Returns the number of rows and unresolved
    references per table.
    """
    snapshot = Store(spark, transfer).snapshot()
    objects_df = read_objects(
        spark, snapshot.locations("transfer") if snapshot else [transfer]
    )
    objects_df = objects_df.withColumn("t_id", col("number") + 1)
    duplicates = (
        objects_df.dropna(subset="tid")
        .groupBy("tid")
        .count()
        .filter("count > 1")
        .take(5)
    )
    if duplicates:
        raise ValueError(f"repeated transfer ids: {[row.tid for row in duplicates]}")

    id_mapping_df = objects_df.select("table_name", "t_id", "tid")
    resolved_tables = {
        name: _resolve_transfer_ids(objects_df, name) for name in MODEL_TABLES
    }
    with Store(spark, target).transaction() as txn:
        tables = {
            name: model.conform_to_schema(df, name)
            for name, df in resolved_tables.items()
        }
        row_counts = txn.replace_all({**tables, "transfer_id": id_mapping_df})
        txn.notes[NEXT_KEY] = row_counts["transfer_id"] + 1
        txn.notes.pop(ORIGINS, None)
    unresolved_df = stacked(
        resolved_tables, MODEL_TABLES, "table_name", "explode(array_repeat(1, lost))"
    )
    count_inputs = {
        "listed": _table_names(spark),
        "row_count": id_mapping_df,
        "without_target": unresolved_df,
    }
    return count_by_key("table_name", count_inputs).drop("listed")


def _table_names(spark: SparkSession) -> DataFrame:
    return create_literal_df(spark, zip(MODEL_TABLES), struct(table_name=TEXT))


def _resolve_transfer_ids(objects_df: DataFrame, table_name: str) -> DataFrame:
    """Resolve a table's transfer IDs to foreign keys; ``lost`` counts unresolved ones per row."""
    source_df = objects_df.filter(f"table_name = '{table_name}'").select(
        "t_id", *typed_columns(table_name)
    )
    df = source_df.withColumn("lost", lit(0))
    for column, parent in FOREIGN_KEYS.get(table_name, {}).items():
        parent_keys_df = objects_df.filter(f"table_name = '{parent}'").selectExpr(
            f"tid {column}", "t_id AS key"
        )
        unresolved_count = expr(f"lost + int({column} IS NOT NULL AND key IS NULL)")
        df = lookup(df, parent_keys_df, column, "left", keys_like=source_df)
        df = df.withColumns({"lost": unresolved_count, column: col("key")}).drop("key")
    return df


def _normalise_for_transfer(source_tables: Tables) -> Tables:
    tables = {name: source_tables[name] for name in MODEL_TABLES}
    rounded_geometry = expr(interlis.round_to_millimetres_sql("geometrie"))
    tables |= {
        name: tables[name].withColumn("geometrie", rounded_geometry) for name in LAYERS
    }
    return tables | {name: tables[name].distinct() for name in _LINK_TABLE_NAMES}


def _polygon_violations(tables: Tables) -> DataFrame:
    """Find invalid rings and, by comparing areas, holes that overlap or extend past their shell."""
    covered_area = common_area(
        "if(fault IS NULL AND size(geometrie) > 1, array(geometrie), NULL)"
    )
    area_mismatch_sql = f"abs(covered - {ring_area('geometrie')}) > {_AREA_TOLERANCE} * greatest(covered, 1)"
    fault_sql = f"coalesce(fault, if(size(geometrie) > 1 AND {area_mismatch_sql}, 'misplaced_hole', NULL))"
    return union_all(
        tables[layer]
        .withColumn("fault", rings.fault("geometrie"))
        .withColumn("covered", covered_area)
        .selectExpr("t_id", f"{fault_sql} AS geometrie")
        .dropna()
        .selectExpr(*Rule(kind="polygon", table=layer, column="geometrie").report())
        for layer in LAYERS
    )


def _drop_invalid_rows(tables: Tables, invalid_keys_df: DataFrame) -> Tables:
    """Drop the rows in ``invalid_keys_df`` and all orphaned rows, cascading along foreign keys."""
    valid_tables = {}
    for name in MODEL_TABLES:
        rule_inputs = {**valid_tables, name: tables[name]}
        orphan_dfs = (
            rule.violations(rule_inputs).select(invalid_keys_df.columns)
            for rule in _foreign_key_rules(name)
        )
        excluded_df = checkpoint(
            union_all([invalid_keys_df.filter(f"table_name = '{name}'"), *orphan_dfs])
        )
        valid_tables[name] = tables[name].join(excluded_df, "t_id", "left_anti")
    return valid_tables


def _foreign_key_rules(table_name: str) -> Iterable[ReferenceRule]:
    for column, parent in FOREIGN_KEYS.get(table_name, {}).items():
        yield ReferenceRule(
            kind="target", table=table_name, column=column, other_table=parent
        )
