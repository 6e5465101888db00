"""Job discovery for the command-line interface."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tieout import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs exported by `streaming` and each `plans` subpackage, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    packages = [
        *(importlib.import_module(package.name) for package in module_infos),
        streaming,
    ]
    return {
        name: getattr(package, name) for package in packages for name in package.__all__
    }
