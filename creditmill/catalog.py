"""Registry of the reports that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from creditmill.metrics import queries as metrics
from creditmill.models import queries as models
from creditmill.operators import queries as operators
from creditmill.plans import queries as plans
from creditmill.profiling import queries as profiling
from creditmill.quality import queries as quality


def public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the modules' public functions in definition order, excluding imported ones."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the report functions from each package's `queries` module. Each takes `(spark, data_dir)`."""
    return public_functions(metrics, quality, profiling, models, plans, operators)
