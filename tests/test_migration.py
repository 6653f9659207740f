"""Tests for migration, model push, and upserting a new migration into the edited model."""

import re
from collections import Counter
from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import raise_error

from tests.support import exact, expected
from tests.support.dataset import Dataset, assert_rows_equal, group_by_key
from wellfield.model import LAYERS, LEGACY_TABLES, LINK_TABLES, MODEL_TABLES, SCHEMAS
from wellfield.operators.frames import stacked
from wellfield.plans.migration import migrate
from wellfield.plans.migration.end_to_end import run_legacy_to_edit_pipeline
from wellfield.plans.migration.push import push_if_valid, push_model
from wellfield.plans.migration.reconcile import (
    reconcile_migration,
    reconcile_sites_and_sectors,
    upsert_migrated_zones,
)
from wellfield.plans.quality.structure import check_model_integrity
from wellfield.sources.store import Store, Transaction
from wellfield.sources.tables import open_tables


def expected_audit_counts(data) -> list[tuple]:
    counts = [
        (
            "sectors",
            "protection_sector",
            len(expected.build_migrated_objects(data, "protection_sector")),
        )
    ]
    for stage, layer in (("zones", "protection_zone"), ("sites", "protection_site")):
        decision_count = len(expected.get_decision_dates(data, layer))
        object_count = len(expected.build_migrated_objects(data, layer))
        counts += [
            (stage, "legal_status", decision_count),
            (stage, "legal_document", 3 * decision_count),
            (stage, layer, object_count),
            (stage, LINK_TABLES[layer].name, 3 * object_count),
        ]
    return counts


def load_legacy_tables(spark, data) -> dict:
    return {name: open_tables(spark, data.folder)[name] for name in LEGACY_TABLES}


def as_text(number: int | None) -> str | None:
    return None if number is None else str(number)


def collect_all_keys(tables) -> list[int]:
    return sorted(
        row.t_id for row in stacked(tables, MODEL_TABLES, "name", "t_id").collect()
    )


@pytest.mark.parametrize(
    ("job", "layer"),
    [
        (migrate.migrate_zones, "protection_zone"),
        (migrate.migrate_sites, "protection_site"),
    ],
)
def test_migrated_objects_inherit_status_and_documents_from_decision(
    spark, data, target, job, layer
):
    result = job(spark, data.folder, target).collect()
    decision_dates = expected.get_decision_dates(data, layer)
    objects = expected.build_migrated_objects(data, layer)
    assert_rows_equal(
        [(row.bemerkungen, *row[3:]) for row in result],
        [
            (
                o.trace,
                o.typ,
                layer == "protection_zone" and (o.row.rrb_date or date.max).year < 2001,
                decision_dates[expected.decision_of(o.row)],
                as_text(o.row.rrbnr),
                3,
                o.polygon,
            )
            for o in objects
        ],
    )
    decision_by_trace = {o.trace: expected.decision_of(o.row) for o in objects}
    status_decisions = {
        (row.astatus, decision_by_trace[row.bemerkungen]) for row in result
    }
    assert (
        len(status_decisions)
        == len(dict(status_decisions))
        == len(set(decision_by_trace.values()))
    )

    output_tables = open_tables(spark, target)
    statuses_df = output_tables["legal_status"].select(
        "rechtsstatus", "rechtskraftdatum"
    )
    assert_rows_equal(
        statuses_df,
        [("inKraft", decision_date) for decision_date in decision_dates.values()],
    )
    assert_rows_equal(
        output_tables["legal_document"].drop("t_id"),
        [
            (
                art,
                titel,
                None,
                None,
                number,
                "SO",
                None,
                decision_date,
                "inKraft",
                None,
                None,
            )
            for (_, rrbnr), decision_date in decision_dates.items()
            for art, titel, number in (
                ("Rechtsvorschrift", "Regierungsratsbeschluss", as_text(rrbnr)),
                ("Rechtsvorschrift", "Schutzzonenreglement", None),
                ("Hinweis", "Schutzzonenplan", None),
            )
        ],
    )


def test_sectors_are_migrated_from_both_legacy_tables(spark, data):
    sectors = expected.build_migrated_objects(data, "protection_sector")
    result_df = migrate.migrate_sectors(spark, data.folder)
    assert_rows_equal(
        result_df.drop("t_id"), [(o.trace, o.typ, "de", o.polygon) for o in sectors]
    )


def test_keys_are_independent_of_source_row_order(spark, data, like_a_cluster):
    zones_df = open_tables(spark, data.folder)["legacy_zone"]
    shuffled_tables = {
        "legacy_zone": zones_df.repartition(5, "zone").sortWithinPartitions("new_date")
    }
    assert_rows_equal(
        migrate.migrate_zones(spark, shuffled_tables),
        migrate.migrate_zones(spark, data.folder),
    )


def test_resumed_migration_matches_uninterrupted_run(
    spark, data, tmp_path, target, monkeypatch
):
    counts = expected_audit_counts(data)
    expected_audit = [
        (*row, f"{row[0]}: {row[2]} Zeilen in [{row[1]}] eingefuegt.") for row in counts
    ]
    assert_rows_equal(
        migrate.migrate_all(spark, data.folder, f"{tmp_path}/unbroken"), expected_audit
    )
    baseline_tables = open_tables(spark, f"{tmp_path}/unbroken")
    assert collect_all_keys(baseline_tables) == list(
        range(1, 1 + sum(row[2] for row in counts))
    )

    original_append = Transaction.append

    def fail_on_links(transaction, name, df):
        if name == "zone_document":
            raise OSError("disk full")
        return original_append(transaction, name, df)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Transaction, "append", fail_on_links)
        migrate.migrate_all(spark, data.folder, target)
    store = Store(spark, target)
    partial_snapshot = store.snapshot()
    assert len(collect_all_keys(partial_snapshot)) == counts[0][2]

    assert_rows_equal(
        migrate.migrate_all(spark, data.folder, target, resume=True), expected_audit
    )
    resumed_snapshot = store.snapshot()
    assert resumed_snapshot.locations(
        "protection_sector"
    ) == partial_snapshot.locations("protection_sector")
    assert len(store.unused_folders()) == 3
    for name in MODEL_TABLES:
        assert resumed_snapshot[name].schema == SCHEMAS[name]
        assert_rows_equal(resumed_snapshot[name], baseline_tables[name])
    row_counts = {
        name: sum(row[2] for row in counts if row[1] == name) for name in MODEL_TABLES
    }
    assert_rows_equal(
        check_model_integrity(spark, target),
        [(name, n, n, 0) for name, n in row_counts.items()],
    )


def test_single_stage_replaces_only_its_own_rows(spark, data, target):
    migrate.migrate_all(spark, data.folder, target)
    before = open_tables(spark, target)
    migrate.migrate_sites(spark, data.folder, target)
    after = open_tables(spark, target)
    keys = collect_all_keys(after)
    assert (
        len(keys)
        == len(set(keys))
        == sum(row[2] for row in expected_audit_counts(data))
    )
    for name in ("protection_sector", "protection_zone", "zone_document"):
        assert after.locations(name) == before.locations(name)
    assert check_model_integrity(spark, target).filter("dangling > 0").isEmpty()


def test_resume_rejects_different_source(spark, data, sample, target):
    migrate.migrate_sectors(spark, data.folder, target)
    other_source = {
        name: df.filter("ogc_fid % 2 = 0")
        for name, df in load_legacy_tables(spark, sample).items()
    }
    with pytest.raises(ValueError, match="another source"):
        migrate.migrate_all(spark, other_source, target, resume=True)
    assert Store(spark, target).version() == 1


def test_quarantine_and_model_are_committed_atomically(
    spark, data, target, monkeypatch
):
    def failing_append(*args):
        raise OSError("disk full")

    monkeypatch.setattr(Transaction, "append", failing_append)
    with pytest.raises(OSError, match="disk full"):
        migrate.migrate_valid_only(spark, data.folder, target)
    assert Store(spark, target).version() == 0


def test_invalid_ring_quarantines_entire_feature(spark, data, target):
    expected_rows = []
    for table, row in data.stacked(LEGACY_TABLES):
        if expected.get_target_layer(table, row):
            polygons = expected.parse_polygons(row)
            error = exact.fault(sum(polygons, ()))
            object_count = 0 if error else len(polygons)
            expected_rows.append(
                (table, row.ogc_fid, error, object_count, row.wkb_geometry)
            )

    assert_rows_equal(
        migrate.migrate_valid_only(spark, data.folder, target),
        [row[:4] for row in expected_rows],
    )
    output_tables = open_tables(spark, target)
    assert stacked(output_tables, LAYERS, "layer").count() == sum(
        row[3] for row in expected_rows
    )
    assert_rows_equal(
        output_tables["rejected_feature"].select(
            "source_table", "ogc_fid", "fault", "wkb_geometry"
        ),
        [(*row[:3], row[4]) for row in expected_rows if row[2]],
    )


def test_legacy_to_edit_pipeline_end_to_end(spark, data, target):
    expected_rows = [
        (
            o.table,
            o.row.ogc_fid,
            o.member,
            layer,
            o.typ,
            expected.points_of(o.polygon),
            link_count,
        )
        for layer, link_count in zip(LAYERS, (3, 3, 0), strict=True)
        for o in expected.build_migrated_objects(data, layer, plain_member=1)
    ]
    assert_rows_equal(
        run_legacy_to_edit_pipeline(spark, data.folder, target), expected_rows
    )

    total_rows = sum(row[2] for row in expected_audit_counts(data))
    rerun_df = run_legacy_to_edit_pipeline(spark, data.folder, target, stage="push")
    assert sum(row.row_count for row in rerun_df.collect()) == total_rows
    assert Store(spark, f"{target}/edit").snapshot().notes["next_key"] == total_rows + 1
    assert Store(spark, f"{target}/working").version() == 1


def test_failed_push_preserves_existing_tables(spark, data, target):
    push_model(spark, data.folder, target)
    tables = {name: df.limit(0) for name, df in open_tables(spark, data.folder).items()}
    failing_df = spark.range(1).select(
        raise_error("lost source").cast("bigint").alias("t_id")
    )
    tables["zone_document"] = tables["zone_document"].unionByName(
        failing_df, allowMissingColumns=True
    )
    with pytest.raises(Exception, match="lost source"):
        push_model(spark, tables, target)
    for name, df in open_tables(spark, target).items():
        assert_rows_equal(df, data.tuples(name))


def test_push_rejects_invalid_model_and_preserves_existing_model(
    spark, tmp_path, target
):
    zone = {"t_id": 2, "typ": "any", "istaltrechtlich": True, "astatus": 1}
    valid_model = {
        "legal_status": [{"t_id": 1, "rechtsstatus": "any"}],
        "protection_zone": [zone],
    }
    invalid_model = {
        "legal_status": valid_model["legal_status"] * 3,
        "protection_zone": [zone, zone | {"t_id": 3, "astatus": 9, "typ": None}],
        "zone_document": [{"t_id": 4, "zone_id": 2}] * 2,
    }
    accepted_df, rejected_df = (
        push_if_valid(
            spark, Dataset.write(tmp_path / name, model).folder, target
        ).filter("offered > 0")
        for name, model in (("sound", valid_model), ("broken", invalid_model))
    )
    assert_rows_equal(accepted_df, [(name, 1, 0, True) for name in valid_model])
    assert_rows_equal(
        rejected_df, zip(invalid_model, (3, 2, 2), (2, 1, 2), [False] * 3, strict=True)
    )
    snapshot = Store(spark, target).snapshot()
    assert (
        snapshot.version,
        snapshot.notes["next_key"],
        collect_all_keys(snapshot),
    ) == (1, 3, [1, 2])
    assert_rows_equal(
        open_tables(spark, f"{target}/refused")["refused_row"][
            "t_id", "column_name", "rule"
        ],
        [
            (1, "t_id", "unique"),
            (3, "astatus", "target"),
            (3, "typ", "required"),
            (4, "rechtsvorschrift", "required"),
            (4, "t_id", "unique"),
        ],
    )


def trace_of(row, layer: str = "protection_zone") -> str | None:
    table_pattern = r" \((gsab|gszustr)\)" if layer == "protection_sector" else ""
    match = re.match(
        f"Altdaten-FID{table_pattern}: [0-9]+-[0-9]+", row.bemerkungen or ""
    )
    return match and match[0]


def outcome(source, objects) -> str:
    if not objects or not source:
        return "no_source" if objects else "not_migrated"
    if len(objects) > 1:
        return "several"
    if objects[0].typ != source.typ:
        return "type_differs"
    return "same" if objects[0].geometrie == source.polygon else "geometry_differs"


def test_reconciliation_reports_first_mismatch(spark, data):
    expected_rows = []
    for layer in LAYERS:
        source_by_trace = {
            o.trace: o
            for o in expected.build_migrated_objects(data, layer, plain_member=1)
        }
        edited_by_trace = group_by_key(data[layer], partial(trace_of, layer=layer))
        for trace in {*source_by_trace, *edited_by_trace} - {None}:
            objects = edited_by_trace[trace]
            min_id = min((row.t_id for row in objects), default=None)
            expected_rows.append(
                (
                    layer,
                    trace,
                    outcome(source_by_trace.get(trace), objects),
                    len(objects),
                    min_id,
                )
            )
    zone_rows = [row[1:] for row in expected_rows if row[0] == "protection_zone"]
    assert_rows_equal(reconcile_migration(spark, data.folder), zone_rows)
    site_and_sector_rows = [row for row in expected_rows if row[0] != "protection_zone"]
    assert_rows_equal(
        reconcile_sites_and_sectors(spark, data.folder), site_and_sector_rows
    )


def test_upsert_preserves_edits_and_is_idempotent(spark, data, target):
    source_by_trace = {
        o.trace: o
        for o in expected.build_migrated_objects(
            data, "protection_zone", plain_member=1
        )
    }
    expected_rows = []
    for zone in data["protection_zone"]:
        trace, before = trace_of(zone), (zone.typ, zone.geometrie)
        if trace and trace not in source_by_trace:
            expected_rows.append((zone.t_id, trace, "deleted", None, None))
        else:
            after = (
                (source_by_trace[trace].typ, source_by_trace[trace].polygon)
                if trace
                else before
            )
            expected_rows.append(
                (zone.t_id, trace, "kept" if after == before else "updated", *after)
            )
    inserts = [
        source_by_trace[trace]
        for trace in source_by_trace.keys() - {row[1] for row in expected_rows}
    ]
    expected_rows += [(None, o.trace, "inserted", o.typ, o.polygon) for o in inserts]

    result_df = upsert_migrated_zones(spark, data.folder, target)
    assert_rows_equal(result_df.drop("t_id"), expected_rows)

    merged = open_tables(spark, target)
    max_id = max((row.t_id for _, row in data.stacked(MODEL_TABLES)), default=0)
    new_key_count = 4 * len(inserts) + 4 * len(
        {expected.decision_of(o.row) for o in inserts}
    )
    assert [key for key in collect_all_keys(merged) if key > max_id] == list(
        range(max_id + 1, max_id + 1 + new_key_count)
    )
    deleted_ids = {row[0] for row in expected_rows if row[2] == "deleted"}
    assert_rows_equal(
        merged["zone_document"].filter(f"t_id <= {max_id}"),
        [
            vars(link)
            for link in data["zone_document"]
            if link.zone_id not in deleted_ids
        ],
    )
    retained_zones = [
        zone for zone in data["protection_zone"] if zone.t_id not in deleted_ids
    ]
    assert_rows_equal(
        merged["protection_zone"]
        .filter(f"t_id <= {max_id}")
        .select("t_id", "bemerkungen", "astatus"),
        [(zone.t_id, zone.bemerkungen, zone.astatus) for zone in retained_zones],
    )
    rerun_df = upsert_migrated_zones(
        spark, {**open_tables(spark, data.folder), **merged}
    )
    assert Counter(row.outcome for row in rerun_df.collect()) == Counter(
        kept=len(expected_rows) - len(deleted_ids)
    )
