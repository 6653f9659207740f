"""Tests for validation, its configuration, and checks that cannot be expressed in SQL."""

import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from tests.support import exact, expected
from tests.support.dataset import Dataset, assert_rows_equal, group_by_key
from wellfield.model import LAYERS
from wellfield.plans import load_reference_sql
from wellfield.plans.quality import validation
from wellfield.plans.quality.plausibility import (
    find_document_parish_mismatches,
    find_title_spelling_variants,
)
from wellfield.plans.quality.rulebook import RULES, parse_enabled_rules
from wellfield.plans.quality.structure import check_polygon_validity
from wellfield.sources.store import Store

CHECKS = (
    validation.check_required_values,
    validation.check_unique_values,
    validation.check_references,
    validation.check_code_lists,
    validation.check_document_values,
    validation.check_conditional_rules,
)


def test_validation_aggregates_individual_checks(spark, data, target):
    findings_sql = " UNION ALL ".join(
        f"SELECT '{check.__name__}' AS name, table_name, severity, t_id, column_name "
        f"FROM ({load_reference_sql(check)})"
        for check in CHECKS
    )
    _, rows = data.sql(
        f"""SELECT name, table_name, severity, count(*), count(DISTINCT t_id) FROM ({findings_sql})
            WHERE (name, column_name) != ('check_references', 'rechtsvorschrift') GROUP BY ALL"""
    )
    assert_rows_equal(validation.validate_model(spark, data.folder, target), rows)
    failed = any(row[2] == "hard" for row in rows)
    assert Store(spark, target).snapshot().notes["verdict"] == (
        "failed" if failed else "passed"
    )


@pytest.mark.parametrize(
    ("switches", "severities", "verdict"),
    [
        ("", ["hard"], "failed"),
        ('[protection_site.t_id]\nmultiplicity = "soft"', ["soft"], "passed"),
        ('validation = "off"', [], "passed"),
    ],
)
def test_config_determines_validation_result(
    spark, tmp_path, target, switches, severities, verdict
):
    unlinked_site = {
        "legal_status": [{"t_id": 1, "rechtsstatus": "inKraft", "rechtskraftdatum": 0}],
        "protection_site": [
            {"t_id": 2, "typ": "Areal", "istaltrechtlich": False, "astatus": 1}
        ],
    }
    source = Dataset.write(tmp_path / "source", unlinked_site).folder
    (tmp_path / "switches.toml").write_text(switches)
    summary_df = validation.validate_model(
        spark, source, target, f"{tmp_path}/switches.toml"
    )
    assert [row.severity for row in summary_df.collect()] == severities
    assert Store(spark, target).snapshot().notes["verdict"] == verdict


def test_config_disables_only_the_specified_rule():
    (disabled_rule,) = set(RULES) - set(
        parse_enabled_rules('[legal_document.textimweb]\nunique = "off"')
    )
    assert (disabled_rule.column, disabled_rule.kind) == ("textimweb", "unique")


@pytest.mark.parametrize(
    "switches",
    [
        'validation = "maybe"',
        'valdation = "off"',
        '[legal_document.url]\nunique = "off"',
        '[legal_document.textimweb]\nunique = "no"',
    ],
)
def test_config_rejects_unknown_keys_and_values(switches):
    with pytest.raises(ValueError, match="unknown switch"):
        parse_enabled_rules(switches)


def test_reports_invalid_polygons(spark, data):
    errors = [
        (layer, row.t_id, exact.fault(row.geometrie))
        for layer, row in data.stacked(LAYERS)
    ]
    assert_rows_equal(
        check_polygon_validity(spark, data.folder), [row for row in errors if row[2]]
    )


def test_finds_municipality_number_mismatches(spark, data):
    parish_counts = defaultdict(Counter)
    for key, documents in expected.linked_documents(data).items():
        numbers = {
            parish.bfs_gemeindenummer for parish in expected.parishes_of(data)[key]
        } - {None}
        for document in {(d.t_id, d.gemeinde) for d in documents}:
            parish_counts[document].update(numbers)
    rows = [
        (key, number, len(counts), max(sorted(counts), key=counts.get))
        for (key, number), counts in parish_counts.items()
        if counts and number not in counts
    ]
    assert_rows_equal(find_document_parish_mismatches(spark, data.folder), rows)


def test_finds_title_spelling_variants(spark, data):
    def normalise_title(document):
        lowercased = unicodedata.normalize(
            "NFC", document.offiziellertitel or ""
        ).lower()
        return " ".join(re.findall("[^ \t\n\r\xa0]+", lowercased))

    rows = []
    for title, documents in group_by_key(
        filter(normalise_title, data["legal_document"]), normalise_title
    ).items():
        min_id, spellings = min(d.t_id for d in documents), {
            d.offiziellertitel for d in documents
        }
        rows += [
            (d.t_id, title, min_id, len(spellings))
            for d in documents
            if len(spellings) > 1
        ]
    assert_rows_equal(find_title_spelling_variants(spark, data.folder), rows)
