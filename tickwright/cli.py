"""Command-line interface: `python -m tickwright JOB --input FOLDER [--output FOLDER] [options]`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Mapping, Sequence

from tickwright.catalog import JOBS, Job
from tickwright.session import build_session
from tickwright.sources.table import publish


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run one job, write its tables if an output folder is given, and show its first rows."""
    args = _build_parser(jobs).parse_args(argv)
    job = jobs[args.job]
    _spark, _data_dir, *job_params = inspect.signature(job).parameters
    result_df = job(
        build_session(args.master),
        args.input,
        **{name: getattr(args, name) for name in job_params},
    )
    if args.output and (args.store_result or "output" not in job_params):
        result_df = publish(result_df, f"{args.output}/results", args.job)
    if args.show:
        result_df.show(args.show, truncate=False)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickwright", description="Market-tick jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--output", help="folder in which to store the job's tables"
        )
        subparser.add_argument(
            "--store-result",
            action="store_true",
            help="also store the returned rows, as jobs without tables of their own always do",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each job-specific parameter, inferring its type from the default."""
    for name, parameter in inspect.signature(job).parameters.items():
        if name in ("spark", "data_dir", "output"):
            continue
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if isinstance(default, bool):
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        elif isinstance(default, tuple):
            element_type = type(default[0]) if default else str
            parser.add_argument(flag, nargs="+", type=element_type, default=default)
        elif default is None:
            parser.add_argument(flag)
        else:
            help_text = f"default: {default}"
            parser.add_argument(
                flag, type=type(default), default=default, help=help_text
            )
