"""Tests for the command-line interface."""

import pytest

from tests.support.dataset import Dataset
from wellfield.cli import main
from wellfield.jobs import all_jobs
from wellfield.sources.store import Store


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(all_jobs()) < set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_writes_output(spark, data, tmp_path, target):
    output_path = f"{tmp_path}/result"
    options = ["--target", target, "--days", "2020-06-30", "--output", output_path]
    assert main(["incremental_pull", data.folder, *options]) == 0
    snapshot = Store(spark, target).snapshot()
    assert snapshot.notes["merged_until"] == "2020-06-30"
    assert spark.read.parquet(output_path).count() == snapshot["legacy_zone"].count()


def test_failed_validation_returns_nonzero_exit_code(spark, tmp_path, capsys):
    source_path = Dataset.write(tmp_path, {"legal_status": [{"t_id": 1}]}).folder
    assert main(["validate_model", source_path]) == 1
    assert "check_required_values" in capsys.readouterr().out
