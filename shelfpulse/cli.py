"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import inspect
import logging
from argparse import ArgumentParser, BooleanOptionalAction, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date
from typing import get_args, get_origin

from shelfpulse.jobs import JOBS, Job
from shelfpulse.session import get_spark_session


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the job selected on the command line, then save or show its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    job = jobs[options["job"]]
    result = job(get_spark_session(), **_build_arguments(job, options))
    if options["save"]:
        result.write.parquet(options["save"])
    elif options["show"]:
        result.show(options["show"], truncate=60)


def build_parser(jobs: Mapping[str, Job] = JOBS) -> ArgumentParser:
    parser = ArgumentParser("shelfpulse", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            help=docstring.partition("\n")[0],
            description=docstring,
            formatter_class=RawDescriptionHelpFormatter,
        )
        _add_options(command, job)
        command.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        command.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="default: 20"
        )
    return parser


def year_and_month(text: str) -> tuple[int, int]:
    """Parse a period such as '2019-12' into ``(year, month)``."""
    first_day = date.fromisoformat(f"{text}-01")
    return first_day.year, first_day.month


def _get_parameters(func: Callable) -> list[inspect.Parameter]:
    params = inspect.signature(func).parameters.values()
    return [param for param in params if param.name != "spark"]


def _add_options(parser: ArgumentParser, func: Callable) -> None:
    """Add one option per parameter, expanding dataclass parameters into one option per field."""
    for param in _get_parameters(func):
        flag = f"--{param.name.replace('_', '-')}"
        if is_dataclass(param.annotation):
            _add_options(parser, param.annotation)
        elif param.default is param.empty:
            parser.add_argument(flag, required=True, **_get_argparse_kwargs(param))
        else:
            default_kwargs = {"default": param.default, "help": "default: %(default)s"}
            parser.add_argument(flag, **default_kwargs, **_get_argparse_kwargs(param))


def _get_argparse_kwargs(param: inspect.Parameter) -> dict:
    param_type = param.annotation
    if param.name == "period":
        return {"type": year_and_month, "metavar": "YYYY-MM"}
    if param_type is bool:
        return {"action": BooleanOptionalAction}
    type_args = get_args(param_type) or (param_type,)
    return {
        "type": date.fromisoformat if type_args[0] is date else type_args[0],
        "nargs": {tuple: len(type_args), Sequence: "+"}.get(get_origin(param_type)),
    }


def _build_arguments(
    func: Callable, options: Mapping[str, object]
) -> dict[str, object]:
    def resolve_value(param: inspect.Parameter) -> object:
        param_type = param.annotation
        if is_dataclass(param_type):
            return param_type(**_build_arguments(param_type, options))
        return options[param.name]

    return {param.name: resolve_value(param) for param in _get_parameters(func)}
