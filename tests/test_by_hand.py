"""Test relational jobs on small datasets against hand-computed expected rows."""

from datetime import date

import pytest

from tests.support.dataset import Dataset, assert_rows_equal
from wellfield.jobs import all_jobs

OLD = date(1999, 5, 4)
NEW = date(2005, 1, 2)
LATER = date(2005, 3, 4)
ZONE, SITE = "protection_zone", "protection_site"
STATUS = "legal_status"
DOCUMENT = "legal_document"
DECISION = "Regierungsratsbeschluss"
RULES = "Schutzzonenreglement"
PLAN = "Schutzzonenplan"
BINDING, HINT = "Rechtsvorschrift", "Hinweis"
UNMAPPED_CODE_MESSAGE = "Umbauproblem: Nicht behandelte Codierung von Attibut [zone]"


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


MODEL = {
    "legacy_zone": table(
        "ogc_fid archive zone rrbnr rrb_date",
        (1, 0, " GZ2B", 7, NEW),
        (2, 0, "gz1", 7, LATER),
        (3, 0, "SARE", None, OLD),
        (4, 1, "GZ1", 8, NEW),
    ),
    STATUS: table(
        "t_id rechtsstatus rechtskraftdatum", (1, "inKraft", OLD), (2, "odd", None)
    ),
    ZONE: table(
        "t_id typ astatus istaltrechtlich bemerkungen bemerkungen_lang",
        (10, "S3_kantonal", 1, True, "", "fr"),
        (11, "s1", 1, False, None, "de"),
        (12, None, 99, None, None, None),
    ),
    SITE: table("t_id typ astatus", (10, "Areal", 2)),
    DOCUMENT: table(
        "t_id art titel offiziellenr publiziertab",
        (20, BINDING, DECISION, "7", NEW),
        (21, HINT, PLAN, None, OLD),
        (22, None, None, None, None),
    ),
    "zone_document": table(
        "t_id rechtsvorschrift zone_id",
        (30, 20, 10),
        (30, 20, 10),
        (31, 21, 11),
        (32, 20, 99),
    ),
    "site_document": table("t_id rechtsvorschrift site_id", (33, 98, 10)),
    "document_hint": table(
        "t_id ursprung hinweis",
        (3, 20, 21),
        (4, 20, 21),
        (5, 21, 20),
        (6, 21, 22),
        (7, 22, 98),
    ),
}

EXPECTED = {
    "check_undocumented_objects": [
        (ZONE, 11, "only_hints", 1),
        (ZONE, 12, "no_link", 0),
        (SITE, 10, "no_document", 1),
    ],
    "check_shared_keys": [(10, [SITE, ZONE])],
    "localised_texts": [(ZONE, 10, "bemerkungen", "fr", "")],
    "derive_decision_documents": [
        ("zone", 2005, 7, DECISION, "2005$7", BINDING, "7", LATER, "SO", "inKraft"),
        ("zone", 2005, 7, RULES, "2005$7", BINDING, None, LATER, "SO", "inKraft"),
        ("zone", 2005, 7, PLAN, "2005$7", HINT, None, LATER, "SO", "inKraft"),
        ("site", 1999, None, DECISION, "1999", BINDING, None, OLD, "SO", "inKraft"),
        ("site", 1999, None, RULES, "1999", BINDING, None, OLD, "SO", "inKraft"),
        ("site", 1999, None, PLAN, "1999", HINT, None, OLD, "SO", "inKraft"),
    ],
    "zone_link_counts": [(10, "S3_kantonal", 2), (11, "s1", 1), (12, None, 0)],
    "resolve_lookups": [
        (ZONE, 10, "S3 kantonal", True, "inKraft", OLD, None),
        (ZONE, 11, None, True, "inKraft", OLD, None),
        (ZONE, 12, None, False, None, None, None),
        (SITE, 10, "Areal", True, None, None, None),
    ],
    "display_labels": [
        (DOCUMENT, 20, "Regierungsratsbeschluss 7"),
        (DOCUMENT, 21, "Schutzzonenplan 21"),
        (DOCUMENT, 22, None),
        (ZONE, 10, "S3_kantonal (ID: 10)"),
        (ZONE, 11, "s1 (ID: 11)"),
        (ZONE, 12, None),
        (SITE, 10, "10"),
        (STATUS, 1, "04.05.1999 - inKraft"),
        (STATUS, 2, None),
    ],
    "sorted_table_views": [
        (DOCUMENT, 22, 1, None),
        (DOCUMENT, 21, 2, OLD),
        (DOCUMENT, 20, 3, NEW),
        (STATUS, 2, 1, None),
        (STATUS, 1, 2, OLD),
        (ZONE, 10, 1, None),
        (ZONE, 11, 2, None),
        (ZONE, 12, 3, None),
    ],
    "document_hints": [
        (20, 21, DECISION, HINT, PLAN, None, None, 2),
        (21, 20, PLAN, BINDING, DECISION, None, None, 1),
        (21, 22, PLAN, None, None, None, None, 1),
    ],
    "legacy_code_census": [
        ("legacy_zone", " GZ2B", "S2", True, 1),
        ("legacy_zone", "gz1", UNMAPPED_CODE_MESSAGE, False, 1),
    ],
    "decision_conflicts": [
        ("zone", "2005$7", 2, 1, 2, NEW, LATER, False),
        ("site", "1999", 1, 1, 1, OLD, OLD, True),
    ],
    "top_blocking_documents": [(20, 1, 1, 1)],
    "legal_date_mismatches": [
        (10, OLD, NEW, False, True),
        (11, OLD, None, True, False),
    ],
    "hint_closure": [
        (20, 21, 1, HINT),
        (20, 22, 2, None),
        (21, 20, 1, BINDING),
        (21, 22, 1, None),
    ],
    "hint_cycles": [(20, 20, 2), (21, 20, 2)],
    "document_impact": [(20, 1, 2, 0), (21, 1, 2, 0), (22, 0, 2, 0)],
    "frequent_documents": [(20, 3), (21, 1), (98, 1)],
}


@pytest.fixture(scope="module")
def model(tmp_path_factory) -> str:
    return Dataset.write(tmp_path_factory.mktemp("by-hand"), MODEL).folder


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, model, name):
    assert_rows_equal(all_jobs()[name](spark, model), EXPECTED[name])


def test_top_blocking_documents_breaks_ties_at_limit_by_lowest_key(spark, tmp_path):
    links = [(document_id, 1) for document_id in range(130)] + [(129, 2)]
    tables = {
        ZONE: table("t_id", (1,), (2,)),
        DOCUMENT: [{"t_id": document_id, "art": BINDING} for document_id in range(130)],
        "zone_document": table("rechtsvorschrift zone_id", *links),
    }
    ranked_df = all_jobs()["top_blocking_documents"](
        spark, Dataset.write(tmp_path, tables).folder
    )
    assert_rows_equal(
        ranked_df, [(129, 1, 2, 1)] + [(key, key + 2, 1, 0) for key in range(99)]
    )


def test_document_impact_handles_long_cycle_without_transitive_closure(spark, tmp_path):
    size = 20_000
    hints = [(key, key, (key + 1) % size) for key in range(size)] + [(size, 5, size)]
    tables = {
        ZONE: [{"t_id": key} for key in range(size)],
        DOCUMENT: [{"t_id": key} for key in range(size + 1)],
        "zone_document": table(
            "rechtsvorschrift zone_id", *((key, key) for key in range(size))
        ),
        "document_hint": table("t_id ursprung hinweis", *hints),
    }
    impact_df = all_jobs()["document_impact"](
        spark, Dataset.write(tmp_path, tables).folder
    )
    assert_rows_equal(
        impact_df, [(key, int(key < size), size, 0) for key in range(size + 1)]
    )
