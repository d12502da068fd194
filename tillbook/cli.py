"""Run a Tillbook job on Spark. Every job is a command, and its keyword arguments are the options."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tillbook.params import today
from tillbook.plans import (
    clients,
    dashboard,
    estimates,
    inspection,
    learning,
    loading,
    products,
    sales,
    streams,
)
from tillbook.session import build_session

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    loading,
    inspection,
    dashboard,
    clients,
    products,
    sales,
    estimates,
    learning,
    streams,
)


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return the public job functions defined in `modules`, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run the job specified in `argv`, then write its result or show its first rows."""
    parser = _build_parser(discover_jobs(modules))
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)

    job = discover_jobs(modules)[args.job]
    spark = build_session(f"tillbook {args.job}", args.cores, dict(args.conf))
    try:
        result = job(
            spark,
            args.data,
            **{
                option.name: getattr(args, option.name)
                for option in _get_job_options(job)
            },
        )
    except ValueError as error:
        parser.exit(2, f"tillbook {args.job}: {error}\n")
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data", required=True, help="folder with the input tables, or a store"
    )
    common.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )
    common.add_argument(
        "--show", type=int, default=20, help="rows to print if there is no --output"
    )
    common.add_argument(
        "--cores", type=int, help="run on this machine with so many cores"
    )
    common.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting as KEY=VALUE",
    )

    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=docstring.splitlines()[0],
            description=docstring,
        )
        hints = typing.get_type_hints(job)
        for option in _get_job_options(job):
            allowed_types = typing.get_args(hints[option.name]) or (hints[option.name],)
            default = today() if option.name == "run_date" else option.default
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=next(
                    (
                        numeric_type
                        for numeric_type in (int, float)
                        if numeric_type in allowed_types
                    ),
                    str,
                ),
                default=default,
                help="optional" if default is None else f"default: {default}",
            )
    return parser
