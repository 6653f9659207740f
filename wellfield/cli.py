"""Command-line interface: ``wellfield JOB SOURCE [options]``.

Each job is a subcommand whose arguments are derived from the job's signature. A source is a
folder, a JDBC URL, or a TOML file that describes a database.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from wellfield.jobs import all_jobs
from wellfield.plans.migration.pull import load_deliveries
from wellfield.plans.migration.push import push_if_valid
from wellfield.plans.publishing.exchange import export_xml, import_xml
from wellfield.plans.publishing.federal import export_federal_transfer, import_transfer
from wellfield.plans.quality.validation import validate_model
from wellfield.session import build_session
from wellfield.sources.scratch import discard_checkpoints

# argparse options by type annotation. All other parameters are parsed as strings.
_ARGPARSE_OPTIONS_BY_TYPE = {
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "float": {"type": float},
    "date | None": {"type": date.fromisoformat},
    "Iterable[date]": {"type": date.fromisoformat, "nargs": "+"},
    "Iterable[str]": {"nargs": "+"},
}

# For each job that validates data, the predicate matching result rows that indicate failure.
_FAILURE_CONDITIONS = {
    validate_model: "severity = 'hard'",
    export_federal_transfer: "NOT deliverable",
    push_if_valid: "NOT accepted",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit status is 1 if a validation fails."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wellfield").setLevel(logging.INFO)

    spark = build_session(f"wellfield {job.__name__}")
    try:
        result = job(spark, **options)
        if isinstance(result, DataFrame) and output_path:
            result.write.parquet(output_path)
        elif isinstance(result, DataFrame):
            result.show(30, truncate=60)
        return int(
            job in _FAILURE_CONDITIONS
            and not result.filter(_FAILURE_CONDITIONS[job]).isEmpty()
        )
    finally:
        discard_checkpoints(spark)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wellfield", description="Groundwater protection data jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    transfer_jobs = (
        load_deliveries,
        export_xml,
        import_xml,
        import_transfer,
        push_if_valid,
    )
    jobs = [*all_jobs().values(), *transfer_jobs]
    for job in sorted(jobs, key=lambda job: job.__name__):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        _add_arguments(subparser, job)
    return parser


def _add_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        options = _ARGPARSE_OPTIONS_BY_TYPE.get(parameter.annotation, {})
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, **options)
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(flag, default=parameter.default, **options)
    subparser.add_argument(
        "--output", help="write the result to this new folder, as Parquet"
    )
    subparser.set_defaults(job=job)
