"""Ready-to-run jobs. Each takes `(spark, data_dir)` and returns its result as a DataFrame.

`data_dir` contains the tables in `rotorwatch.schemas.TABLE_SCHEMAS` and is read-only: a job writes
to its `target` or, by default, to a new directory under `spark.checkpoint.dir`. The `*_SQL`
constant next to a job is its DuckDB reference query, and the tests compare the two results.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all jobs in this package, keyed by name."""
    module_names = (
        info.name for info in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: function
        for module in map(import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
