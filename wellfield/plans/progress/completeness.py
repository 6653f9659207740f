"""Document completeness checks for zones and sites.

Migrated documents have no official title or URL. An object is complete when each of its links to
a binding document has a title and a URL that are unique within that object; otherwise it is open.
An object with no such links counts as undocumented, not open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from wellfield.functions.text import fingerprint
from wellfield.operators.frames import count_by_key
from wellfield.operators.lookup import lookup
from wellfield.plans.links import (
    IS_BINDING,
    OBJECT_KEY_COLUMNS,
    documents,
    links,
    objects,
)
from wellfield.sources.scratch import checkpoint
from wellfield.sources.tables import Source, Tables, open_tables


def binding_documents(tables: Tables) -> DataFrame:
    """Return the binding documents with fingerprints in ``title`` and ``url``.

    Titles can be very long and a document can have millions of links, so the full text is kept
    out of joins.
    """
    title_sql = fingerprint("offiziellertitel")
    url_sql = fingerprint("textimweb")
    return documents(
        tables, f"{title_sql} AS title", f"{url_sql} AS url", where=IS_BINDING
    )


def binding_links(tables: Tables) -> DataFrame:
    """Return the links joined to `binding_documents`, including duplicates."""
    return lookup(links(tables).dropna(), binding_documents(tables), "document_id")


def count_documents_per_object(links_df: DataFrame) -> DataFrame:
    """Count each object's `binding_links` and distinct titles and URLs, and derive ``is_open``."""
    return (
        links_df.groupBy(OBJECT_KEY_COLUMNS)
        .agg(
            expr("count(*) AS doc_count"),
            expr("count(DISTINCT title) AS title_count"),
            expr("count(DISTINCT url) AS url_count"),
        )
        .withColumn("is_open", expr("least(title_count, url_count) < doc_count"))
    )


def open_objects(tables: Tables, *columns: str) -> DataFrame:
    """Return the open zones and sites with the given column expressions."""
    open_keys_df = (
        count_documents_per_object(binding_links(tables))
        .filter("is_open")
        .select(OBJECT_KEY_COLUMNS)
    )
    return objects(tables, *columns).join(open_keys_df, OBJECT_KEY_COLUMNS)


def find_blocking_documents(tables: Tables) -> DataFrame:
    """Return one row per object and blocking document, flagging a missing title or URL.

    A document is non-blocking if its title and its URL each occur in exactly one of the object's
    links. A single-row group identifies its document, so two aggregations find all blocking
    documents without self-joining or collecting an object's links.
    """
    field_values_df = binding_links(tables).selectExpr(
        *OBJECT_KEY_COLUMNS,
        "document_id",
        "title IS NULL AS lacks_title",
        "url IS NULL AS lacks_url",
        "posexplode(array(binary(string(document_id)), title, url)) AS (field, value)",
    )
    missing_flags = [F.max(name).alias(name) for name in ("lacks_title", "lacks_url")]
    return (
        field_values_df.filter("value IS NOT NULL")
        .groupBy(*OBJECT_KEY_COLUMNS, "field", "value")
        .agg(
            expr("count(*) AS holders"),
            expr("min(document_id) AS document_id"),
            *missing_flags,
        )
        .filter("field = 0 OR holders = 1")
        .groupBy(*OBJECT_KEY_COLUMNS, "document_id")
        .agg(expr("count_if(field > 0) AS own_values"), *missing_flags)
        .filter("own_values < 2")
        .drop("own_values")
    )


def document_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Count the binding documents, titles and URLs of each zone and site; flag the open ones."""
    tables = open_tables(spark, source)
    counts_df = objects(tables).join(
        count_documents_per_object(binding_links(tables)), OBJECT_KEY_COLUMNS
    )
    return counts_df.selectExpr(
        "layer", "object_id AS t_id", "* EXCEPT (layer, object_id)"
    )


def top_blocking_documents(
    spark: SparkSession, source: Source, top_n: int = 100
) -> DataFrame:
    """Rank documents by the number of objects they block, to prioritise fixes.

    ``sole_blocker`` counts the objects blocked only by that document.
    """
    tables = open_tables(spark, source)
    blockers_df = find_blocking_documents(tables).select(
        *OBJECT_KEY_COLUMNS, "document_id"
    )
    blockers_df = checkpoint(blockers_df.join(objects(tables), OBJECT_KEY_COLUMNS))
    sole_blockers_df = (
        blockers_df.groupBy(OBJECT_KEY_COLUMNS)
        .agg(expr("count(*) AS documents"), expr("min(document_id) AS document_id"))
        .filter("documents = 1")
    )
    counts_df = count_by_key(
        "document_id", {"objects": blockers_df, "sole_blocker": sole_blockers_df}
    )
    top_df = counts_df.orderBy(desc("objects"), "document_id").limit(top_n)
    ranking_sql = (
        "sort_array(collect_list(struct(-objects, document_id, objects, sole_blocker)))"
    )
    return (
        top_df.selectExpr(f"{ranking_sql} AS ranking")
        .selectExpr("posexplode(ranking) AS (ahead, entry)")
        .selectExpr("entry.*", "ahead + 1 AS place")
        .select("document_id", "place", "objects", "sole_blocker")
    )
