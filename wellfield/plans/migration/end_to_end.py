"""Run the pull, migrate and push stages as a single pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellfield.functions.geometry import point_count
from wellfield.model import LAYERS
from wellfield.operators.frames import stacked
from wellfield.plans.links import links
from wellfield.plans.migration.features import origin_columns
from wellfield.plans.migration.migrate import migrate_all
from wellfield.plans.migration.pull import pull_legacy
from wellfield.plans.migration.push import push_model
from wellfield.sources.scratch import new_scratch_folder
from wellfield.sources.tables import Source, Tables, open_tables


def run_legacy_to_edit_pipeline(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    stage: str | None = None,
) -> DataFrame:
    """Load the legacy source through the ``working``, ``model`` and ``edit`` stores under target.

    Each stage reads the previous stage's output, and the first failure aborts the run. Returns
    every object in the edit store with its lineage. If ``stage`` (pull, migrate or push) is given,
    only that stage runs and its result is returned instead.
    """
    root = target or new_scratch_folder(spark)
    working_path, model_path, edit_path = (
        f"{root}/{name}" for name in ("working", "model", "edit")
    )
    stages = {
        "pull": lambda: pull_legacy(spark, source, working_path),
        "migrate": lambda: migrate_all(spark, working_path, model_path),
        "push": lambda: push_model(spark, model_path, edit_path),
    }
    if stage is not None:
        if stage not in stages:
            raise ValueError(
                f"unknown stage {stage!r}; choose from {', '.join(stages)}"
            )
        return stages[stage]()
    for run_stage in stages.values():
        run_stage()
    return _objects_with_origin(open_tables(spark, edit_path))


def _objects_with_origin(edit_tables: Tables) -> DataFrame:
    objects_df = stacked(
        edit_tables,
        LAYERS,
        "layer",
        "t_id AS object_id",
        *origin_columns(),
        "typ",
        f"{point_count('geometrie')} AS points",
    )
    link_counts_df = links(edit_tables).groupBy("layer", "object_id").count()
    return objects_df.join(link_counts_df, ["layer", "object_id"], "left").selectExpr(
        "source_table",
        "ogc_fid",
        "member",
        "layer",
        "typ",
        "points",
        "coalesce(count, 0) AS links",
    )
