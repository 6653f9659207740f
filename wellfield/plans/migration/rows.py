"""Build model rows from legacy features, with surrogate keys from a single gapless sequence.

Keys are allocated in blocks. A decision uses one key for its status and the next three for its
documents; a zone or site uses one for itself and the next three for its links. Document and link
keys are therefore offsets from the parent key and need no join or separate row numbering.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wellfield import model
from wellfield.model import conform_to_schema
from wellfield.operators.frames import run_concurrently
from wellfield.operators.lookup import lookup
from wellfield.operators.numbering import NumberedRows, number_rows
from wellfield.plans.migration.features import decisions, polygons_with_lineage
from wellfield.sources.store import Transaction

# Initial documents of every decision: (kind, legal nature, whether it has the decision number).
DOCUMENT_SPECS = (
    (model.DECISION, model.BINDING, True),
    (model.REGULATION, model.BINDING, False),
    (model.PLAN, model.HINT, False),
)
KEYS_PER_DECISION = 1 + len(DOCUMENT_SPECS)

# Store metadata keys: the next sequence value, and each migrated stage's key range and source.
NEXT_KEY = "next_key"
ORIGINS = "migration_origins"


class KeySequence:
    """Surrogate key sequence shared by all model tables and committed together with their rows."""

    def __init__(self, txn: Transaction):
        self._notes = txn.notes

    def assign(self, numbered_rows: NumberedRows, block: int) -> DataFrame:
        """Allocate ``block`` keys per row and replace the row number with the first of them."""
        df, key_column, row_count = numbered_rows
        start_key = self._notes.get(NEXT_KEY, 1)
        self._notes[NEXT_KEY] = start_key + row_count * block
        return df.withColumn(key_column, expr(f"{start_key} + {key_column} * {block}"))


class LayerDraft(NamedTuple):
    """New objects and decisions with row numbers but no keys yet. Sectors have no decisions.

    Building the draft is the expensive part of a stage and is independent of earlier stages.
    """

    objects: NumberedRows
    decisions: NumberedRows | None = None

    @classmethod
    def of(
        cls, objects_df: DataFrame, decisions_df: DataFrame | None = None
    ) -> LayerDraft:
        """Assign row numbers to the objects, in their current order, and to any decisions."""
        tasks = {"objects": partial(number_rows, objects_df, "t_id")}
        if decisions_df is not None:
            tasks["decisions"] = partial(
                number_rows, decisions_df.orderBy("decision"), "astatus"
            )
        return cls(**run_concurrently(tasks))

    @classmethod
    def of_layer(cls, layer: str, features_df: DataFrame) -> LayerDraft:
        """Build the draft for all features of a layer."""
        is_enacted = layer in model.ENACTED_LAYERS
        return cls.of(
            decode_in_source_order(features_df),
            decisions(features_df) if is_enacted else None,
        )

    def with_keys(self, sequence: KeySequence) -> tuple[DataFrame, DataFrame]:
        """Return the decisions keyed by ``astatus`` and the zones or sites keyed by ``t_id``."""
        return sequence.assign(self.decisions, KEYS_PER_DECISION), sequence.assign(
            self.objects, KEYS_PER_DECISION
        )


def decode_in_source_order(features_df: DataFrame) -> DataFrame:
    """Decode features into polygons in a deterministic order.

    Sorting before decoding keeps the shuffle small, since it only moves the encoded bytes.
    """
    return polygons_with_lineage(features_df.orderBy("ogc_fid", "trace_prefix"))


def build_layer_rows(
    layer: str, draft: LayerDraft, sequence: KeySequence
) -> dict[str, DataFrame]:
    """Build the rows that a layer's draft adds to the model, keyed by table name."""
    if draft.decisions is None:
        return {
            layer: conform_to_schema(sequence.assign(draft.objects, block=1), layer)
        }
    decisions_df, objects_df = draft.with_keys(sequence)
    return {
        **build_decision_rows(decisions_df),
        **build_object_rows(layer, objects_df, decisions_df),
    }


def explode_decision_documents(decisions_df: DataFrame) -> DataFrame:
    """Explode decisions into one row per document, with its attributes and 1-based ``place``."""
    structs_sql = ", ".join(
        f"struct({position} AS place, '{kind}' AS titel, '{nature}' AS art, {has_number} AS numbered)"
        for position, (kind, nature, has_number) in enumerate(DOCUMENT_SPECS, 1)
    )
    return decisions_df.selectExpr("*", f"inline(array({structs_sql}))").selectExpr(
        "* EXCEPT (numbered)",
        "if(numbered, string(rrbnr), NULL) AS offiziellenr",
        "rrb_date AS publiziertab",
        f"'{model.CANTON}' AS kanton",
        f"'{model.IN_FORCE}' AS rechtsstatus",
    )


def build_decision_rows(decisions_df: DataFrame) -> dict[str, DataFrame]:
    """Build the status and document rows for decisions already keyed by ``astatus``."""
    statuses_df = decisions_df.selectExpr(
        "astatus AS t_id",
        f"'{model.IN_FORCE}' AS rechtsstatus",
        "rrb_date AS rechtskraftdatum",
    )
    documents_df = explode_decision_documents(decisions_df).withColumn(
        "t_id", expr("astatus + place")
    )
    return {
        "legal_status": conform_to_schema(statuses_df, "legal_status"),
        "legal_document": conform_to_schema(documents_df, "legal_document"),
    }


def build_object_rows(
    layer: str, objects_df: DataFrame, decisions_df: DataFrame
) -> dict[str, DataFrame]:
    """Join keyed zones or sites to their decision's status and build the links to its documents."""
    link_table = model.LINK_TABLES[layer]
    status_keys_df = decisions_df.select("decision", "astatus")
    links_df = (
        lookup(objects_df.select("t_id", "decision"), status_keys_df, "decision")
        .withColumn("place", expr(f"explode(sequence(1, {len(DOCUMENT_SPECS)}))"))
        .selectExpr(
            "t_id + place AS t_id",
            "astatus + place AS rechtsvorschrift",
            f"t_id AS {link_table.object_column}",
        )
    )
    return {
        layer: conform_to_schema(lookup(objects_df, status_keys_df, "decision"), layer),
        link_table.name: links_df,
    }
