"""Validate the model against its data quality rules, by rule kind or all at once."""

from __future__ import annotations

import logging
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wellfield.functions.text import recode
from wellfield.operators.rules import Rule, violations
from wellfield.plans.migration.features import UNMAPPED_MARKER
from wellfield.plans.quality.rulebook import rules_of_kind, parse_enabled_rules
from wellfield.sources.folder import read_file
from wellfield.sources.store import Store
from wellfield.sources.tables import Source, open_tables

log = logging.getLogger(__name__)

# rule kind -> check name in the summary (the job that lists its violations, if there is one)
CHECK_NAMES = {
    "required": "check_required_values",
    "unique": "check_unique_values",
    "target": "check_references",
    "code_list": "check_code_lists",
    "value": "check_document_values",
    "condition": "check_conditional_rules",
    "multiplicity": "objects_without_links",
}

_CELL_KEY_COLUMNS = ("table_name", "t_id", "column_name")


def _run_checks(
    spark: SparkSession, source: Source, kind: str, *columns: str
) -> DataFrame:
    return violations(
        spark, open_tables(spark, source), rules_of_kind(kind)
    ).selectExpr(*columns)


def check_required_values(spark: SparkSession, source: Source) -> DataFrame:
    """List nulls in required columns. Empty strings do not count as null."""
    return _run_checks(spark, source, "required", *_CELL_KEY_COLUMNS, "severity")


def check_unique_values(spark: SparkSession, source: Source) -> DataFrame:
    """List rows with a duplicate key, URL or official title within their table."""
    return _run_checks(
        spark, source, "unique", *_CELL_KEY_COLUMNS, "severity", "occurrences"
    )


def check_references(spark: SparkSession, source: Source) -> DataFrame:
    """List foreign keys that reference a missing status, document, zone or site."""
    return _run_checks(
        spark,
        source,
        "target",
        *_CELL_KEY_COLUMNS,
        "bigint(bad_value) AS missing_id",
        "severity",
    )


def check_code_lists(spark: SparkSession, source: Source) -> DataFrame:
    """List values that are not in their code list, flagging migration mapping failures."""
    unmapped = f"startswith(bad_value, '{UNMAPPED_MARKER}') AS mapping_failure"
    return _run_checks(
        spark,
        source,
        "code_list",
        *_CELL_KEY_COLUMNS,
        "bad_value",
        unmapped,
        "severity",
    )


def check_document_values(spark: SparkSession, source: Source) -> DataFrame:
    """List documents with a malformed URL, an unknown kind or an invalid municipality."""
    columns = ("t_id", "column_name", "table_name", "bad_value", "severity")
    return _run_checks(spark, source, "value", *columns)


def check_conditional_rules(spark: SparkSession, source: Source) -> DataFrame:
    """List zones whose type and cantonal type conflict, and in-force statuses without a date."""
    return _run_checks(
        spark, source, "condition", *_CELL_KEY_COLUMNS, "bad_value", "severity"
    )


def load_enabled_rules(spark: SparkSession, config: str | None) -> list[Rule]:
    """Load the rules enabled in the ``config`` file, defaulting to the bundled configuration."""
    default_path = resources.files(__package__).joinpath("switches.toml")
    return parse_enabled_rules(
        read_file(spark, config) if config else default_path.read_text("utf-8")
    )


def validate_model(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    config: str | None = None,
) -> DataFrame:
    """Run all rules enabled in the ``config`` file and return the violation counts.

    Every violation is written to ``violation``. The verdict is ``failed`` if any has severity
    ``hard``, otherwise ``passed``; it is logged and stored in the target's ``notes`` metadata.
    """
    rules = load_enabled_rules(spark, config)
    with Store(spark, target).transaction() as txn:
        count = txn.replace(
            "violation", violations(spark, open_tables(spark, source), rules)
        )
        passed = txn["violation"].filter("severity = 'hard'").isEmpty()
        txn.notes["verdict"] = "passed" if passed else "failed"
    log.info("validation %s with %d violations", txn.notes["verdict"], count)
    check_name = expr(f"{recode('rule', CHECK_NAMES, 'other')} AS check_name")
    return (
        txn["violation"]
        .groupBy(check_name, "table_name", "severity")
        .agg(expr("count(*) AS violations"), expr("count(DISTINCT t_id) AS bad_keys"))
    )
