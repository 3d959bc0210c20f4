"""Discovery of the built-in jobs for the command-line interface."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction, signature
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from crewledger import plans, streaming, workflows

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return every public ``(spark, data_dir) -> DataFrame`` function, keyed by name."""
    modules = (
        import_module(module_info.name)
        for package in (plans, streaming, workflows)
        for module_info in iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    sig = signature(function)
    return (
        not function.__name__.startswith("_")
        and list(sig.parameters)[:2] == ["spark", "data_dir"]
        and sig.return_annotation is DataFrame
    )
