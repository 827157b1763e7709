"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import Any

from claimspan import plans, streaming
from claimspan.plans.loading import named
from claimspan.plans.prediction import entrants, saved
from claimspan.plans.release import audits, exports
from claimspan.runtime import session_builder
from claimspan.sources import database
from claimspan.sources.csv_files import write_reports

JOBS = {
    name: getattr(module, name)
    for module in [plans, streaming]
    for name in module.__all__
}
COMMANDS = {
    **JOBS,
    "audit_panels": audits.audit_panels,
    "query_warehouse": named.query_warehouse,
    "release_update": audits.release_update,
    "score_cohort": saved.score_cohort,
    "score_entrants": entrants.score_entrants,
    "sql": database.sql,
    "train_entry_model": entrants.train_entry_model,
    "train_models": saved.train_models,
    "verify_request": exports.verify_request,
}


def _unwrap_optional(hint: Any) -> Any:
    if typing.get_origin(hint) in (UnionType, typing.Union):
        return next(arg for arg in typing.get_args(hint) if arg is not NoneType)
    return hint


def _get_converter(hint: Any) -> Callable[[str], Any]:
    """Return an option parser for a type. Lists use ``a,b``, mappings ``key=value;key=value``."""
    origin = typing.get_origin(hint)
    arg_converters = [_get_converter(h) for h in typing.get_args(hint)]

    def parse_sequence(text: str) -> tuple:
        return tuple(arg_converters[0](item) for item in text.split(",") if item)

    def parse_mapping(text: str) -> dict:
        pairs = (pair.split("=", 1) for pair in text.split(";"))
        return {
            arg_converters[0](key): arg_converters[1](value) for key, value in pairs
        }

    converters = {
        Sequence: parse_sequence,
        Mapping: parse_mapping,
        date: date.fromisoformat,
    }
    return converters.get(origin or hint, hint)


def _format_default(value: Any) -> str:
    """Format a default value in command-line syntax."""
    if isinstance(value, Mapping):
        return ";".join(f"{key}={_format_default(item)}" for key, item in value.items())
    return ",".join(map(str, value)) if isinstance(value, tuple) else str(value)


def _get_parameters(target: Callable) -> list[tuple[str, Any, Any]]:
    """Return the name, type and default of each parameter except ``spark``."""
    return [
        (name, _unwrap_optional(parameter.annotation), parameter.default)
        for name, parameter in inspect.signature(target).parameters.items()
        if name != "spark"
    ]


def _add_options(
    parser: argparse.ArgumentParser, target: Callable, defaults: Any = None
) -> None:
    for name, hint, default in _get_parameters(target):
        flag = f"--{name.replace('_', '-')}"
        default = getattr(defaults, name, default)
        if dataclasses.is_dataclass(hint):
            _add_options(parser, hint, default)
        elif default is inspect.Parameter.empty:
            parser.add_argument(flag, type=_get_converter(hint), required=True)
        else:
            help_text = f"default: {_format_default(default)}" if default else None
            parser.add_argument(flag, type=_get_converter(hint), help=help_text)


def _build_arguments(target: Callable, options: Mapping[str, Any]) -> dict[str, Any]:
    arguments = {}
    for name, hint, _ in _get_parameters(target):
        if dataclasses.is_dataclass(hint):
            if fields := _build_arguments(hint, options):
                arguments[name] = hint(**fields)
        elif options[name] is not None:
            arguments[name] = options[name]
    return arguments


def build_parser(
    commands: Mapping[str, Callable] = COMMANDS,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser("claimspan", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(commands.items()):
        description = inspect.getdoc(job).replace("``", "")
        help_text = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=help_text, description=description)
        _add_options(subparser, job)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="save the result as CSV in FOLDER"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="preview N rows"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Callable] = COMMANDS
) -> None:
    """Run the requested job, then save or preview its result."""
    options = build_parser(commands).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("claimspan").setLevel(logging.INFO)
    spark = session_builder(f"claimspan {options.job}").getOrCreate()
    job = commands[options.job]
    result = job(spark, **_build_arguments(job, vars(options)))
    if options.save:
        write_reports(spark, options.save, {options.job: result})
    elif options.show:
        result.show(options.show)
