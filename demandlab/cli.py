"""Command-line interface: one subcommand per job, with the job's keyword arguments as options."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType, NoneType, UnionType

from pyspark.sql import DataFrame

from demandlab import plans, streaming
from demandlab.session import build_session

Job = Callable[..., DataFrame]
_PARSERS = {date: date.fromisoformat, bool: json.loads}


def discover_jobs(
    packages: Sequence[ModuleType] = (plans, streaming)
) -> dict[str, Job]:
    """Find public functions that take ``(spark, data_dir[, output])`` and return a DataFrame."""
    jobs = {}
    for package in packages:
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and _is_job(function):
                    jobs[name] = function
    return jobs


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, derived from its signature and docstring."""
    parser = argparse.ArgumentParser(
        prog="demandlab", description="Run a job on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="folder of the input tables, or another job's output"
        )
        subparser.add_argument(
            "--result", help="new folder for the result; by default it is shown"
        )
        for option in _get_job_options(job):
            if _is_namedtuple(option.default):
                for field, field_type in typing.get_type_hints(
                    type(option.default)
                ).items():
                    _add_option(
                        subparser, field, field_type, getattr(option.default, field)
                    )
            else:
                _add_option(subparser, option.name, option.annotation, option.default)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser(jobs or discover_jobs()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    arg_values, kwargs = vars(args), {}
    for option in _get_job_options(args.job):
        if _is_namedtuple(option.default):
            kwargs[option.name] = option.default._make(
                arg_values[f] for f in option.default._fields
            )
        else:
            kwargs[option.name] = arg_values[option.name]

    spark = build_session(args.master, dict(pair.split("=", 1) for pair in args.conf))
    result = args.job(spark, args.data_dir, **kwargs)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=40)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    positional = [
        p.name for p in signature.parameters.values() if p.kind != p.KEYWORD_ONLY
    ]
    has_job_params = positional in (
        ["spark", "data_dir"],
        ["spark", "data_dir", "output"],
    )
    is_public = not function.__name__.startswith("_")
    return is_public and has_job_params and signature.return_annotation is DataFrame


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _is_namedtuple(value: object) -> bool:
    return hasattr(value, "_fields")


def _add_option(
    parser: argparse.ArgumentParser, name: str, arg_type: type, default: object
) -> None:
    if isinstance(arg_type, UnionType):
        (arg_type,) = set(typing.get_args(arg_type)) - {NoneType}
    is_list = typing.get_origin(arg_type) is Sequence
    if is_list:
        (arg_type,) = typing.get_args(arg_type)
    is_required = default is inspect.Parameter.empty
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=_PARSERS.get(arg_type, arg_type),
        nargs="+" if is_list else None,
        required=is_required,
        default=None if is_required else default,
        help=None if is_required or default is None else "default: %(default)s",
    )
