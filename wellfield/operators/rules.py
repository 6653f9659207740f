"""Declarative data quality rules, evaluated into a single table of violations."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wellfield.functions.text import fingerprint, literal
from wellfield.model import BIGINT, TEXT, struct
from wellfield.operators.frames import create_literal_df, union_all
from wellfield.operators.lookup import lookup

VIOLATION_SCHEMA = struct(
    rule=TEXT,
    table_name=TEXT,
    column_name=TEXT,
    severity=TEXT,
    t_id=BIGINT,
    bad_value=TEXT,
    occurrences=BIGINT,
)


@dataclass(frozen=True, kw_only=True)
class Rule:
    """A constraint on one column. Rules of the same ``kind`` are enabled or disabled together."""

    kind: str
    table: str
    column: str
    severity: str = "hard"

    def report(self, occurrences: str = "NULL") -> list[str]:
        """Return SQL expressions for the `VIOLATION_SCHEMA` columns of a failing row."""
        return [
            f"{literal(self.kind)} AS rule",
            f"{literal(self.table)} AS table_name",
            f"{literal(self.column)} AS column_name",
            f"{literal(self.severity)} AS severity",
            "t_id",
            f"string({self.column}) AS bad_value",
            f"bigint({occurrences}) AS occurrences",
        ]


@dataclass(frozen=True, kw_only=True)
class RowRule(Rule):
    """Each row must satisfy the SQL condition ``holds``. As in a CHECK constraint, null passes."""

    holds: str


@dataclass(frozen=True, kw_only=True)
class UniqueRule(Rule):
    """Non-null values must be unique. All rows with a duplicated value are reported."""

    def violations(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        df = tables[self.table].filter(f"{self.column} IS NOT NULL")
        if self.column == "t_id":
            duplicates_df = df.groupBy("t_id").count().filter("count > 1")
        else:
            value_fingerprint = fingerprint(f"string({self.column})")
            df = df.selectExpr("t_id", self.column, f"{value_fingerprint} AS value")
            duplicates_df = lookup(
                df, df.groupBy("value").count().filter("count > 1"), "value"
            )
        return duplicates_df.selectExpr(*self.report("count"))


@dataclass(frozen=True, kw_only=True)
class ReferenceRule(Rule):
    """A foreign key constraint: each non-null value must exist in the referenced column."""

    other_table: str
    other_column: str = "t_id"

    def violations(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        df = tables[self.table].selectExpr(*dict.fromkeys(["t_id", self.column]))
        reference_df = tables[self.other_table].selectExpr(
            f"{self.other_column} AS {self.column}"
        )
        if self.other_column != "t_id":
            reference_df = reference_df.distinct()
        unmatched_df = lookup(df.dropna(), reference_df, self.column, "left_anti")
        return unmatched_df.selectExpr(*self.report())


def violations(
    spark: SparkSession, tables: Mapping[str, DataFrame], rules: Iterable[Rule]
) -> DataFrame:
    """Return one `VIOLATION_SCHEMA` row per rule and failing key.

    Row rules on the same table are evaluated in a single scan.
    """
    violation_dfs = []
    checks_by_table = defaultdict(list)
    for rule in rules:
        if isinstance(rule, RowRule):
            violation_struct = f"struct({', '.join(rule.report())})"
            checks_by_table[rule.table].append(
                f"if(NOT ({rule.holds}), {violation_struct}, NULL)"
            )
        else:
            violation_dfs.append(rule.violations(tables))
    for table, checks in checks_by_table.items():
        results_df = tables[table].selectExpr(
            f"explode(array({', '.join(checks)})) AS violation"
        )
        violation_dfs.append(
            results_df.filter("violation IS NOT NULL").select("violation.*")
        )
    return (
        union_all(violation_dfs).distinct()
        if violation_dfs
        else create_literal_df(spark, [], VIOLATION_SCHEMA)
    )
