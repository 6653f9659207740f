"""Pure-Python business rules, for expected results that cannot be expressed in SQL."""

from __future__ import annotations

from functools import cache
from types import SimpleNamespace

from tests.support import exact
from tests.support.dataset import Dataset, group_by_key
from wellfield.model import ENACTED_LAYERS, LAYERS, LEGACY_TABLES, LINK_TABLES

# Mappings from legacy codes to model types, and remark templates that record source lineage.
TYPE_MAPPINGS = {
    "legacy_zone": {"GZ1": "S1", "GZ2": "S2", "GZ2B": "S2", "GZ3": "S3"},
    "legacy_inflow": {"Zo": "Zo", "Zu": "Zu"},
    "legacy_sector": {"B": "UB", "O": "Ao", "U": "Au"},
}
UNMAPPED_CODE_TEMPLATE = "Umbauproblem: Nicht behandelte Codierung von Attibut [{}]"
LINEAGE_TEMPLATES = {
    "legacy_zone": "Altdaten-FID: {}-{}",
    "legacy_inflow": "Altdaten-FID (gszustr): {}-{}",
    "legacy_sector": "Altdaten-FID (gsab): {}-{}",
}


def get_legacy_code(table: str, row) -> str | None:
    return row.typ if table == "legacy_inflow" else row.zone


def parse_polygons(row) -> tuple:
    return exact.from_wkb(row.wkb_geometry)[3]


def decision_of(row) -> tuple:
    return row.rrb_date and row.rrb_date.year, row.rrbnr


def points_of(polygon) -> int:
    return sum(len(ring or ()) for ring in polygon or ())


def get_target_layer(table: str, row) -> str | None:
    """Return the target layer for a legacy row, or None if the row is not migrated."""
    if row.archive != 0 or (table == "legacy_inflow" and row.im_kanton != 1):
        return None
    if table != "legacy_zone":
        return "protection_sector"
    return {None: None, "SARE": "protection_site"}.get(row.zone, "protection_zone")


def get_decision_dates(data: Dataset, layer: str) -> dict:
    rows = (
        row
        for row in data["legacy_zone"]
        if get_target_layer("legacy_zone", row) == layer
    )
    return {
        decision_key: decision_key[0] and max(row.rrb_date for row in decision_rows)
        for decision_key, decision_rows in group_by_key(rows, decision_of).items()
    }


def build_migrated_objects(
    data: Dataset, layer: str, plain_member: int = 0
) -> list[SimpleNamespace]:
    """Build the objects that the migration is expected to produce for ``layer``."""
    objects = []
    for table, row in data.stacked(LEGACY_TABLES):
        if get_target_layer(table, row) != layer:
            continue
        unmapped_message = UNMAPPED_CODE_TEMPLATE.format(
            "typ" if table == "legacy_inflow" else "zone"
        )
        mapped_type = TYPE_MAPPINGS[table].get(
            (get_legacy_code(table, row) or "").strip(" "), unmapped_message
        )
        _, _, multi, polygons = exact.from_wkb(row.wkb_geometry)
        objects += [
            SimpleNamespace(
                table=table,
                row=row,
                member=member_index,
                trace=LINEAGE_TEMPLATES[table].format(row.ogc_fid, member_index),
                typ="Areal" if layer == "protection_site" else mapped_type,
                polygon=polygon,
            )
            for member_index, polygon in enumerate(
                polygons, 1 if multi else plain_member
            )
        ]
    return objects


def get_rows_with_geometry(data: Dataset, layers=LAYERS) -> list:
    """Return the (layer, row) pairs whose polygon is not missing."""
    return [
        item for item in data.stacked(layers) if not exact.is_missing(item[1].geometrie)
    ]


@cache
def parishes_of(data: Dataset) -> dict[tuple, list]:
    """Map each object's (layer, key) to the parishes it intersects."""
    parishes = [(parish, exact.members(parish.geometrie)) for parish in data["parish"]]
    return {(layer, row.t_id): [] for layer, row in data.stacked(LAYERS)} | {
        (layer, row.t_id): [
            parish
            for parish, members in parishes
            if any(exact.meet(member, row.geometrie) for member in members)
        ]
        for layer, row in get_rows_with_geometry(data)
    }


@cache
def linked_documents(data: Dataset) -> dict[tuple, list]:
    """Map each zone and site to its documents, one per link row, skipping orphaned links."""
    documents = data.by_key("legal_document")
    documents_by_object = {
        (layer, row.t_id): [] for layer, row in data.stacked(ENACTED_LAYERS)
    }
    for layer, (table, column) in LINK_TABLES.items():
        for link in data[table]:
            if (
                layer,
                getattr(link, column),
            ) in documents_by_object and link.rechtsvorschrift in documents:
                documents_by_object[layer, getattr(link, column)].append(
                    documents[link.rechtsvorschrift]
                )
    return documents_by_object


def binding(documents: list) -> list:
    return [document for document in documents if document.art not in (None, "Hinweis")]


def open_objects(data: Dataset) -> set[tuple]:
    return {
        key
        for key, documents in linked_documents(data).items()
        for field in ("offiziellertitel", "textimweb")
        if len({getattr(d, field) for d in binding(documents)} - {None})
        != len(binding(documents))
    }
