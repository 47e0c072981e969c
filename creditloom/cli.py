"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import dataclasses
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Mapping, Sequence
from types import NoneType

from pyspark.sql import DataFrame

from creditloom.errors import InputError
from creditloom.plans import (
    applications,
    evaluation,
    explanations,
    ingestion,
    portfolio,
    preparation,
    profiling,
    reports,
    sampling,
    training,
)
from creditloom.session import start_session
from creditloom.sources.storage import publish_table
from creditloom.streaming import book, decisions

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    ingestion,
    profiling,
    reports,
    preparation,
    sampling,
    training,
    evaluation,
    portfolio,
    applications,
    explanations,
    book,
    decisions,
)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name: public functions in the job modules whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> int:
    """Run one of the ``offered`` jobs and return the exit code, which is 2 if its input is missing or invalid."""
    offered = offered or discover_jobs()
    args = _build_parser(offered).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("creditloom").setLevel(logging.INFO)
    job = offered[args.job]
    options = {
        parameter.name: _resolve_parameter_value(parameter, args)
        for parameter in _get_job_parameters(job)
    }
    try:
        result = job(start_session(f"creditloom {args.job}"), args.data_dir, **options)
    except InputError as error:
        print(f"creditloom {args.job}: {error}", file=sys.stderr)
        return 2
    if args.save:
        result = publish_table(result, args.save)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


def _build_parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="creditloom", description="Retail-loan default analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in offered.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        for parameter in _get_job_parameters(job):
            if dataclasses.is_dataclass(parameter.default):
                for field, default in dataclasses.asdict(parameter.default).items():
                    _add_option(
                        subparser, f"{parameter.name}_{field}", type(default), default
                    )
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        subparser.add_argument(
            "--save", metavar="PATH", help="publish the returned rows as a table"
        )
        subparser.add_argument(
            "--show",
            metavar="N",
            type=int,
            default=20,
            help="print this many rows (default: 20)",
        )
    return parser


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, kind: type, default: object
) -> None:
    if NoneType in typing.get_args(kind):
        kind = typing.get_args(kind)[0]
    if typing.get_origin(kind) is Sequence:
        option_kwargs = {"type": typing.get_args(kind)[0], "nargs": "+"}
    else:
        option_kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if kind is bool
            else {"type": kind}
        )
    help_text = None if default is None else f"default: {default}"
    parser.add_argument(
        f"--{name.replace('_', '-')}", default=default, help=help_text, **option_kwargs
    )


def _resolve_parameter_value(
    parameter: inspect.Parameter, args: argparse.Namespace
) -> object:
    if not dataclasses.is_dataclass(parameter.default):
        return getattr(args, parameter.name)
    fields = {
        name: getattr(args, f"{parameter.name}_{name}")
        for name in dataclasses.asdict(parameter.default)
    }
    return dataclasses.replace(parameter.default, **fields)
