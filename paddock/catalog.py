"""Discover the jobs and queries in ``plans`` and ``streaming`` by naming convention."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from paddock import plans, streaming

_JOB_PREFIX = "run_"
_LOADER_PREFIX = "load_"


def discover_jobs() -> dict[str, Callable]:
    """Map job names to ``run_<name>(spark, ...)`` functions, which read from and write to given locations."""
    return {
        name.removeprefix(_JOB_PREFIX): function
        for name, function, parameters in _iter_public_functions()
        if name.startswith(_JOB_PREFIX) and parameters[0] == "spark"
    }


def discover_queries() -> dict[str, Callable]:
    """Map query names to ``<name>(spark, data_dir)`` functions, which query a directory of input tables."""
    return {
        name: function
        for name, function, parameters in _iter_public_functions()
        if parameters[:2] == ["spark", "data_dir"]
        and not name.startswith(_LOADER_PREFIX)
    }


def discover_sql_statements() -> dict[str, str]:
    """Map query names to their DuckDB SQL, where a constant with the uppercased query name defines it."""
    constants = {
        name: value
        for module in _iter_modules()
        for name, value in vars(module).items()
    }
    return {
        name: constants[name.upper()]
        for name in discover_queries()
        if name.upper() in constants
    }


def _iter_modules() -> Iterator[ModuleType]:
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)


def _iter_public_functions() -> Iterator[tuple[str, Callable, list[str]]]:
    for module in _iter_modules():
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                yield name, function, list(inspect.signature(function).parameters)
