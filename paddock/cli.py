"""Command-line interface: a ``query`` subcommand, plus one per job with an option for each job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Literal, get_args, get_origin

from pyspark.sql import SparkSession

from paddock import catalog
from paddock.session import get_session

QueryName = Literal[tuple(sorted(catalog.discover_queries()))]

_PARSERS = {str: str, int: int, date: date.fromisoformat}


def run_query(
    spark: SparkSession, name: QueryName, data_dir: str, *, output: str | None = None
) -> None:
    """Run a query on a directory of input tables, and write the result to a new directory or show its first rows."""
    result_df = catalog.discover_queries()[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="paddock", description="Run a job or a query."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in sorted({**catalog.discover_jobs(), "query": run_query}.items()):
        description = inspect.getdoc(job).replace("``", "")
        command = commands.add_parser(
            _to_kebab_case(name),
            help=description.splitlines()[0],
            description=description,
        )
        command.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            command.add_argument(
                f"--{_to_kebab_case(parameter.name)}", **_get_argparse_kwargs(parameter)
            )
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _get_argparse_kwargs(parameter: inspect.Parameter) -> dict:
    """Build ``add_argument`` keyword arguments from a parameter's annotation and default."""
    if parameter.annotation is bool:
        return {"action": "store_true"}
    members = get_args(parameter.annotation) or [parameter.annotation]
    kwargs = (
        {"choices": members}
        if get_origin(parameter.annotation) is Literal
        else {"type": _PARSERS[members[0]]}
    )
    if parameter.default is parameter.empty:
        return {**kwargs, "required": True}
    return {**kwargs, "default": parameter.default, "help": "default: %(default)s"}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("paddock").setLevel(logging.INFO)
    job: Callable = options.pop("job")
    job(get_session(), **options)
