"""Command-line interface. Exposes each job as a subcommand, with its parameters as options.

A job is a public function in `cartpulse.plans` or `cartpulse.streaming` whose first parameter is a
`SparkSession` or `Deployment` and whose other parameters are strings, numbers, dates or booleans.
"""

import argparse
import datetime
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cartpulse import plans, streaming
from cartpulse.session import build_session
from cartpulse.streaming.deployment import Deployment, as_queries, await_all

_ARG_PARSERS = {
    str: str,
    int: int,
    float: float,
    datetime.date: datetime.date.fromisoformat,
}


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())


def _get_parameter_type(parameter: inspect.Parameter) -> type:
    """Return the parameter's annotated type, unwrapping `T | None` to `T`."""
    type_args = typing.get_args(parameter.annotation)
    return type_args[0] if type(None) in type_args else parameter.annotation


def _is_job(function: Callable) -> bool:
    types = [_get_parameter_type(parameter) for parameter in _get_parameters(function)]
    return types[:1] in ([SparkSession], [Deployment]) and set(types[1:]) <= {
        bool,
        *_ARG_PARSERS,
    }


def _is_streaming(job: Callable) -> bool:
    return _get_parameters(job)[0].annotation is Deployment


def find_jobs() -> dict[str, Callable]:
    """Discover all jobs and return them keyed by command name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            for name, function in functions:
                if (
                    function.__module__ == module.name
                    and name[0] != "_"
                    and _is_job(function)
                ):
                    jobs[name.replace("_", "-")] = function
    return dict(sorted(jobs.items()))


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in _get_parameters(function)[1:]:
        flag = f"--{parameter.name.replace('_', '-')}"
        if parameter.annotation is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(
                flag, type=_ARG_PARSERS[_get_parameter_type(parameter)], required=True
            )
        else:
            converter = _ARG_PARSERS[_get_parameter_type(parameter)]
            default = parameter.default
            parser.add_argument(
                flag, type=converter, default=default, help=f"default: {default}"
            )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="cartpulse", description="Analytics for an online shop."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in find_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
        if _is_streaming(job):
            _add_options(subparser, Deployment)
        else:
            subparser.add_argument(
                "--save", help="write the result to this new Parquet folder"
            )
            subparser.add_argument(
                "--show", type=int, default=20, help="rows to print if not saved"
            )
    return parser


def _get_job_kwargs(function: Callable, options: argparse.Namespace) -> dict:
    return {p.name: getattr(options, p.name) for p in _get_parameters(function)[1:]}


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the selected job, blocking until it finishes or, for a continuous job, is stopped."""
    job = options.job
    if _is_streaming(job):
        deployment = Deployment(spark, **_get_job_kwargs(Deployment, options))
        await_all(as_queries(job(deployment, **_get_job_kwargs(job, options))))
        return
    result_df: DataFrame = job(spark, **_get_job_kwargs(job, options))
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("cartpulse").setLevel(logging.INFO)
    run(build_session(), options)
