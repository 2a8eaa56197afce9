"""Command-line interface with one subcommand per job, generated from the job's signature."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import datetime, time
from decimal import Decimal

from pyspark.errors import AnalysisException

from barflow.plans.catalog import Job, discover_jobs
from barflow.session import build_session

_ARGUMENT_OPTIONS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    Decimal: {"type": Decimal},
    time: {"type": time.fromisoformat},
    datetime | None: {"type": datetime.fromisoformat},
    Sequence[str]: {"nargs": "+"},
}


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser. Required job parameters are positional; the rest are options."""
    parser = argparse.ArgumentParser(
        "barflow", description="Run one job on Apache Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (offered or discover_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run a job, then either show the first rows of its result or write it all to Parquet."""
    parser = build_parser(offered)
    arguments = vars(parser.parse_args(argv))
    job = arguments.pop("job")
    output_path = arguments.pop("save")
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("barflow").setLevel(logging.INFO)
    try:
        result_df = job(build_session(), **arguments)
    except (ValueError, AnalysisException) as error:
        parser.exit(1, f"barflow: {error}\n")
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=False)


def _add_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    _session, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        type_kwargs = _ARGUMENT_OPTIONS_BY_TYPE.get(parameter.annotation, {})
        if parameter.default is inspect.Parameter.empty:
            subparser.add_argument(parameter.name, **type_kwargs)
        else:
            option = f"--{parameter.name.replace('_', '-')}"
            help_text = "default: %(default)s" if parameter.default else None
            subparser.add_argument(
                option, default=parameter.default, help=help_text, **type_kwargs
            )
    subparser.add_argument(
        "--save", metavar="NEW_FOLDER", help="write the result there as Parquet"
    )
    subparser.set_defaults(job=job)
