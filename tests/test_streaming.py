"""Tests that streaming jobs match the batch result, even after failing around a commit."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import exact, expected
from tests.support.dataset import assert_rows_equal, group_by_key
from tests.support.made_up import rectangle
from wellfield.model import LEGACY_TABLES, SCHEMAS, TEXT, struct
from wellfield.plans import load_reference_sql
from wellfield.sources.store import Snapshot, Store, Transaction
from wellfield.sources.tables import open_tables
from wellfield.streaming import documents, legacy, links, migration, reports, runner


@pytest.fixture
def with_stops(spark, data, target, monkeypatch):
    """Return a runner that injects failures into a job and restarts it after each one.

    The job fails just after its first commit and just before its second. The fixture also asserts
    that no micro-batch reads a table that grows with each batch.
    """
    original_commit = Transaction.commit
    pending_failures = {(0, "after"), (1, "before")}

    def fail_if_scheduled(txn, phase):
        if (failure := (txn.notes.get(runner.LAST_BATCH), phase)) in pending_failures:
            pending_failures.remove(failure)
            raise OSError("stopped by the test")

    def flaky_commit(txn):
        fail_if_scheduled(txn, "before")
        original_commit(txn)
        fail_if_scheduled(txn, "after")

    def run_with_restarts(job):
        try:
            result = job(spark, data.folder, target)
        except StreamingQueryException as error:
            if "stopped by the test" not in str(error):
                raise
            return run_with_restarts(job)
        assert (0, "after") not in pending_failures
        return result

    def read_bounded_table(txn, name):
        table = txn.files[name]
        assert (
            len(table.folders) == 1 and not table.changes
        ), f"{name} grows with the stream"
        return Snapshot.__getitem__(txn, name)

    monkeypatch.setattr(Transaction, "commit", flaky_commit)
    monkeypatch.setattr(Transaction, "__getitem__", read_bounded_table)
    return run_with_restarts


@pytest.mark.parametrize(
    "job",
    [
        documents.stream_document_checks,
        links.stream_link_resolution,
        reports.stream_publication,
    ],
)
def test_restarted_stream_matches_reference_sql(data, with_stops, job):
    assert_rows_equal(with_stops(job), data.sql(load_reference_sql(job))[1])


def test_links_with_null_keys_are_quarantined(spark, data, target, with_stops):
    _, expected_rows = data.sql(load_reference_sql(links.stream_link_dedupe))
    assert_rows_equal(with_stops(links.stream_link_dedupe), expected_rows)
    invalid_link_counts = Counter(
        (name, *row[1:], row[0])
        for name in ("zone_document", "site_document")
        for row in data.tuples(name)
        if None in row
    )
    rejected_df = open_tables(spark, target)["rejected_link"]
    assert_rows_equal(
        rejected_df, [(*row, count) for row, count in invalid_link_counts.items()]
    )


def test_each_sector_is_migrated_exactly_once(spark, data, target, with_stops):
    result_df = with_stops(migration.stream_migrate_sectors)
    sectors = expected.build_migrated_objects(data, "protection_sector")
    expected_rows = [(s.trace, s.typ, expected.points_of(s.polygon)) for s in sectors]
    assert_rows_equal(result_df.drop("t_id"), expected_rows)
    assert_rows_equal(
        result_df.select("t_id"), [(key + 1,) for key in range(len(expected_rows))]
    )
    batches = open_tables(spark, target)["batch_log"].collect()
    assert sum(batch.row_count for batch in batches) == len(expected_rows)


def test_decisions_are_upserted_without_duplicates(spark, data, target, with_stops):
    zones = expected.build_migrated_objects(data, "protection_zone")
    dates = expected.get_decision_dates(data, "protection_zone")
    counts = Counter(expected.decision_of(zone.row) for zone in zones)
    expected_rows = [
        (*key, day, counts[key], 1, 3, 3 * counts[key]) for key, day in dates.items()
    ]
    assert_rows_equal(with_stops(migration.stream_migrate_zones), expected_rows)

    target_tables = open_tables(spark, target)
    table_names = ("legal_status", "legal_document", "protection_zone", "zone_document")
    stored_rows = [row for name in table_names for row in target_tables[name].collect()]
    rows_by_key = {row.t_id: row for row in stored_rows}
    assert len(rows_by_key) == len(stored_rows) == 4 * len(zones) + 4 * len(dates)
    assert sorted(rows_by_key)[: 4 * len(zones)] == list(range(1, 4 * len(zones) + 1))
    assert_rows_equal(
        [
            (
                rows_by_key[link.zone_id].bemerkungen,
                rows_by_key[link.rechtsvorschrift].publiziertab,
            )
            for link in stored_rows
            if "zone_id" in link
        ],
        [(zone.trace, dates[expected.decision_of(zone.row)]) for zone in zones] * 3,
    )


def test_monthly_counts_include_late_rows(data, with_stops):
    monthly_groups = group_by_key(
        data.stacked(LEGACY_TABLES),
        lambda item: (item[0], item[1].new_date and item[1].new_date.replace(day=1)),
    )
    expected_rows = [
        (
            *group_key,
            len(items),
            sum(row.archive == 0 for _, row in items),
            sum(not expected.parse_polygons(row) for _, row in items),
        )
        for group_key, items in monthly_groups.items()
    ]
    assert_rows_equal(with_stops(legacy.stream_monthly_captures), expected_rows)


def test_parish_progress_reflects_streamed_links(data, with_stops):
    parishes_by_object = expected.parishes_of(data)
    counts = Counter(
        parish.t_id
        for key in expected.open_objects(data)
        for parish in parishes_by_object[key]
    )
    expected_rows = [
        (key, counts[key], not counts[key]) for key in data.by_key("parish")
    ]
    assert_rows_equal(with_stops(reports.stream_parish_progress), expected_rows)


def test_archived_zones_are_never_reactivated(spark, tmp_path, target):
    schema = struct(
        **{field.name: field.dataType for field in SCHEMAS["legacy_zone"]}, event=TEXT
    )
    polygon = exact.to_wkb([rectangle(0, 0, 1, 1)], multi=False)
    store = Store(spark, target)
    input_path = f"{tmp_path}/inbox"

    def process_events(capture=(), archive=()):
        rows = [
            {"ogc_fid": key, "event": "capture", "wkb_geometry": polygon}
            for key in capture
        ]
        rows += [{"ogc_fid": key, "event": "archive"} for key in archive]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
            input_path
        )
        legacy.start_legacy_changes(
            runner.read_parquet_stream(spark, input_path, schema), store
        ).awaitTermination()
        return sorted(
            legacy.current_zones(store.snapshot())
            .select("ogc_fid", "members")
            .collect()
        )

    assert process_events(capture=[1, 2, 2, 3], archive=[3, 4]) == [(1, 1), (2, 1)]
    assert process_events(capture=[2, 4, 5], archive=[1, 1]) == [(2, 1), (5, 1)]
    assert process_events(capture=[1, 3]) == [(2, 1), (5, 1)]


def test_stream_cleans_up_batch_checkpoints_and_rejects_changed_source(
    spark, data, target
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/checkpoints-*/*"))
    migration.stream_migrate_sectors(spark, data.folder, target)
    assert set(checkpoint_dir.glob("*/checkpoints-*/*")) == existing_checkpoints

    tables = dict(open_tables(spark, data.folder))
    extra_df = spark.range(1).selectExpr("-1L AS ogc_fid")
    tables["legacy_sector"] = tables["legacy_sector"].unionByName(
        extra_df, allowMissingColumns=True
    )
    with pytest.raises(
        ValueError, match="legacy_sector is not what this target was fed with"
    ):
        migration.stream_migrate_sectors(spark, tables, target)
