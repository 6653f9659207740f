"""Tests for multi-table commits, upserts and the shared checkpoint folder."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support.dataset import assert_rows_equal
from wellfield.sources import scratch
from wellfield.sources import store as store_module
from wellfield.sources.store import Store, replace_tables


def test_commit_is_atomic_for_readers(spark, target):
    store = Store(spark, target)
    old_snapshot = replace_tables(
        spark, target, {"a": spark.range(1), "b": spark.range(2)}
    )
    with store.transaction() as txn:
        assert txn.replace("a", spark.range(10)) == 10
        assert txn.append("b", spark.range(20)) == 20
        assert [df.count() for df in store.snapshot().values()] == [1, 2]
    assert [df.count() for df in store.snapshot().values()] == [10, 22]
    assert old_snapshot["a"].count() == 1
    assert store.unused_folders() == old_snapshot.locations("a")


def test_failed_transaction_commits_nothing(spark, target):
    store = Store(spark, target)
    with pytest.raises(LookupError), store.transaction() as txn:
        txn.replace("a", spark.range(3))
        raise LookupError
    assert store.version() == 0


def test_second_concurrent_commit_is_rejected(spark, target):
    first_txn = Store(spark, target).begin()
    second_txn = Store(spark, target).begin()
    first_txn.notes["writer"], second_txn.notes["writer"] = 1, 2
    first_txn.commit()
    with pytest.raises(FileExistsError):
        second_txn.commit()
    assert Store(spark, target).snapshot().notes == {"writer": 1}


def test_merges_apply_in_order_and_survive_compaction(spark, target, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 4)
    store, expected = Store(spark, target), dict.fromkeys(range(12), 0)
    replace_tables(spark, target, {"t": spark.range(12).selectExpr("id", "0 AS step")})
    for step in range(1, 6):
        changes_df = spark.range(step, 3 * step).selectExpr("id", f"{step} AS step")
        with store.transaction() as txn:
            txn.merge("t", changes_df, ["id"], delete="(id + step) % 3 = 0")
        expected |= {
            key: step if (key + step) % 3 else None for key in range(step, 3 * step)
        }
        assert_rows_equal(
            store.snapshot()["t"],
            [item for item in expected.items() if item[1] is not None],
        )
    assert len(store.snapshot().files["t"].changes) < 4


def test_checkpoints_are_written_to_configured_folder(spark):
    files = scratch.checkpoint(spark.range(3)).inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_discarding_checkpoints_preserves_stores(spark):
    checkpoint_df = scratch.checkpoint(spark.range(3))
    files = checkpoint_df.inputFiles()
    snapshot = replace_tables(spark, None, {"a": checkpoint_df})
    scratch.discard_checkpoints(spark)
    assert not any(Path(urlparse(file).path).exists() for file in files)
    assert snapshot["a"].count() == 3


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_compaction_skips_large_folders(spark, target, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 4)
    (large_folder,) = replace_tables(spark, target, {"t": spark.range(100)}).locations(
        "t"
    )
    for _ in range(5):
        with Store(spark, target).transaction() as txn:
            txn.append("t", spark.range(2, numPartitions=1))
    assert large_folder in txn.locations("t") and len(txn.locations("t")) < 4
    assert txn["t"].count() == 110


def test_only_owned_checkpoints_are_released(spark, target):
    stored_df = replace_tables(spark, target, {"t": spark.range(3)})["t"]
    retained_df = spark.range(3)
    retained_df = scratch.checkpoint(retained_df)
    released_df = scratch.checkpoint(stored_df)
    with scratch.temporary_checkpoints(spark):
        released_files = (
            scratch.checkpoint(retained_df).inputFiles() + released_df.inputFiles()
        )
    scratch.release_checkpoints(released_df, stored_df, None)
    assert not any(Path(urlparse(file).path).exists() for file in released_files)
    assert retained_df.count() == stored_df.count() == 3
