"""Attribute-level reports on the legacy tables: code counts, migration outcomes and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellfield.functions import wkb
from wellfield.functions.text import is_one_of
from wellfield.model import DOUBLE, LEGACY_CODE_COLUMNS, LEGACY_TABLES, SCHEMAS
from wellfield.operators.frames import union_all
from wellfield.plans.migration import features
from wellfield.sources.scratch import checkpoint
from wellfield.sources.store import replace_tables
from wellfield.sources.tables import Source, open_tables


def legacy_code_census(spark: SparkSession, source: Source) -> DataFrame:
    """Count the features per legacy code and report the model type that each code maps to."""
    tables = open_tables(spark, source)
    source_filters = (
        features.SOURCE_FILTERS["protection_zone"]
        | features.SOURCE_FILTERS["protection_sector"]
    )
    return union_all(
        tables[name]
        .filter(source_filters[name])
        .groupBy(code_column)
        .count()
        .selectExpr(
            f"'{name}' AS source_table",
            f"{code_column} AS raw_code",
            f"{features.model_type_sql(name)} AS typ",
            f"{is_one_of(f'trim({code_column})', features.TYPE_MAPPING[name])} IS TRUE AS mapped",
            "count AS features",
        )
        for name, code_column in LEGACY_CODE_COLUMNS.items()
    )


def migration_accounting(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Count the legacy rows by migration outcome: their target object class or drop reason.

    The keys of the dropped rows are written to ``dropped_feature``.
    """
    tables = open_tables(spark, source)
    # table -> (SQL for its table-specific drop reason, SQL for the object class of migrated rows)
    rules = {
        "legacy_zone": (
            "if(zone IS NULL, 'unassigned', NULL)",
            f"if({features.IS_SITE}, 'site', 'zone')",
        ),
        "legacy_inflow": (f"if({features.IS_IN_CANTON}, NULL, 'outside')", "'sector'"),
        "legacy_sector": ("NULL", "'sector'"),
    }
    classified_df = union_all(
        tables[name].selectExpr(
            f"'{name}' AS source_table",
            "ogc_fid",
            "wkb_geometry",
            f"""CASE WHEN archive IS NULL THEN 'no_flag'
                     WHEN NOT {features.IS_CURRENT} THEN 'archived'
                     ELSE {drop_reason} END AS reason""",
            f"{object_class} AS becomes",
        )
        for name, (drop_reason, object_class) in rules.items()
    )
    header = wkb.describe("if(reason IS NULL, wkb_geometry, NULL)")
    outcomes_df = checkpoint(
        classified_df.withColumn("header", header).selectExpr(
            "source_table",
            "ogc_fid",
            "coalesce(reason, if(header.members IS NULL, 'no_geometry', becomes)) AS fate",
            "coalesce(header.members, 0) AS objects",
        )
    )
    replace_tables(
        spark,
        target,
        {"dropped_feature": outcomes_df.filter("objects = 0").drop("objects")},
    )
    return outcomes_df.groupBy("source_table", "fate").agg(
        F.expr("count(*) AS features"), F.expr("sum(objects) AS objects")
    )


def profile_legacy_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each legacy attribute with counts of null, distinct, most frequent and padded values."""
    tables = open_tables(spark, source)
    unpivoted_dfs, columns = [], []
    for name in LEGACY_TABLES:
        # Adding zero normalizes -0.0 to 0.0 before the string cast, so numbers compare by value.
        value_exprs = {
            field.name: f"string({field.name}{' + 0D' if field.dataType == DOUBLE else ''})"
            for field in SCHEMAS[name]
            if field.name != "wkb_geometry"
        }
        stack_args = ", ".join(
            f"{len(columns) + i}, {expr}" for i, expr in enumerate(value_exprs.values())
        )
        unpivoted_dfs.append(
            tables[name].selectExpr(
                f"stack({len(value_exprs)}, {stack_args}) AS (place, value)"
            )
        )
        columns += [
            f"struct('{name}' AS source_table, '{c}' AS column_name)"
            for c in value_exprs
        ]

    # Add a zero count for every column so that the columns of empty tables appear in the result.
    zero_counts_df = spark.range(0, len(columns), 1, 1).selectExpr(
        "int(id) place", "NULL value", "0L count"
    )
    return (
        union_all(unpivoted_dfs)
        .groupBy("place", "value")
        .count()
        .unionByName(zero_counts_df)
        .groupBy("place")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("max(if(value IS NULL, 0, count)) AS top_count"),
            F.expr("sum(if(value != trim(value), count, 0)) AS padded"),
        )
        .selectExpr(
            f"inline(array(array({', '.join(columns)})[place]))", "* EXCEPT (place)"
        )
    )
