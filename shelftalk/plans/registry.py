"""Discovery of the built-in jobs."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from shelftalk import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions under ``shelftalk.plans`` that take ``spark`` and ``data_dir`` first, keyed by name."""
    module_infos = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    return {
        name: function
        for module in (import_module(info.name) for info in module_infos)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
