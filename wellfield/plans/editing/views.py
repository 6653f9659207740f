"""Editor-facing views of the model: resolved codes, labels, link counts and pagination."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wellfield.functions.text import is_one_of
from wellfield.model import CODE_LISTS, ENACTED_LAYERS
from wellfield.operators.frames import run_concurrently, union_all
from wellfield.operators.lookup import lookup
from wellfield.operators.numbering import number_rows
from wellfield.plans.links import statuses
from wellfield.sources.tables import Source, open_tables

# Label formats used by the editing forms. Any null concat argument makes the whole label null.
LABEL_EXPRESSIONS = {
    "legal_document": "concat(nvl(abkuerzung, titel), ' ', nvl(offiziellenr, string(t_id)))",
    "legal_status": "concat(date_format(rechtskraftdatum, 'dd.MM.yyyy'), ' - ', rechtsstatus)",
    "protection_zone": "concat(typ, ' (ID: ', t_id, ')')",
    "protection_site": "string(t_id)",
    "protection_sector": "concat(typ, ' (id: ', t_id, ')')",
}

# The date that each table view is sorted by; the key breaks ties.
SORT_DATE_EXPRESSIONS = {
    "legal_document": "publiziertab",
    "legal_status": "rechtskraftdatum",
    "protection_zone": "date(NULL)",
}


def display_name_sql(table: str, column: str) -> str:
    """Build SQL for a code's display name, which is null if the code is not in the code list."""
    return f"if({is_one_of(column, CODE_LISTS[table, column])}, replace({column}, '_', ' '), NULL)"


def resolve_lookups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each zone and site with its status and the display names of its codes."""
    tables = open_tables(spark, source)
    objects = union_all(
        tables[layer].selectExpr(
            f"'{layer}' AS layer",
            "t_id",
            f"{display_name_sql(layer, 'typ')} AS typ_name",
            "astatus",
        )
        for layer in ENACTED_LAYERS
    )
    status_columns = ("rechtskraftdatum", "kantonalerstatus")
    status_name_sql = (
        f"{display_name_sql('legal_status', 'rechtsstatus')} AS status_name"
    )
    resolved = lookup(
        objects,
        statuses(tables, "true AS found", status_name_sql, *status_columns),
        "astatus",
        "left",
    )
    return resolved.selectExpr(
        "layer",
        "t_id",
        "typ_name",
        "found IS TRUE AS status_found",
        "status_name",
        *status_columns,
    )


def display_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Build the display label of each document, status, zone, site and sector."""
    tables = open_tables(spark, source)
    return union_all(
        tables[name].selectExpr(
            f"'{name}' AS table_name", "t_id", f"{label_sql} AS label"
        )
        for name, label_sql in LABEL_EXPRESSIONS.items()
    )


def sorted_table_views(spark: SparkSession, source: Source) -> DataFrame:
    """Assign documents, statuses and zones 1-based row numbers in view order, for pagination."""
    tables = open_tables(spark, source)

    def compute_view_positions(name: str) -> DataFrame:
        df = tables[name].selectExpr(
            "t_id", f"{SORT_DATE_EXPRESSIONS[name]} AS sort_date"
        )
        numbered = number_rows(df.orderBy("sort_date", "t_id"), "number").rows
        return numbered.selectExpr(
            f"'{name}' AS table_name",
            "t_id",
            "number + 1 AS view_position",
            "sort_date",
        )

    return union_all(
        run_concurrently(
            {
                name: partial(compute_view_positions, name)
                for name in SORT_DATE_EXPRESSIONS
            }
        ).values()
    )


def zone_link_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the link rows of each zone, including dangling ones; zones without links get zero."""
    tables = open_tables(spark, source)
    link_counts = tables["zone_document"].groupBy(col("zone_id").alias("t_id")).count()
    zones_with_counts = tables["protection_zone"].join(link_counts, "t_id", "left")
    return zones_with_counts.selectExpr("t_id", "typ", "coalesce(count, 0) AS num_docs")
