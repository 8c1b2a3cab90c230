"""Every job and report, exposed as a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` is a snapshot or the root of a live warehouse (see ``sources.snapshot``) and is treated
as read-only. Jobs write to a sandbox under ``spark.checkpoint.dir``, so they serve as dry runs.
Where a result can be expressed in SQL, a constant next to the function holds the equivalent DuckDB
query, and the tests compare the two.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def find_queries() -> dict[str, Query]:
    """Return all query functions in this package, keyed by name."""
    modules = (
        import_module(info.name)
        for info in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
