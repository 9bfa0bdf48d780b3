"""Predefined jobs that run on a directory of input tables.

Each job is a function that takes `(spark, data_dir)` and returns a DataFrame. Jobs that write output also take an
`output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from riskloom.queries import (
    applications,
    datasets,
    evaluation,
    features,
    scoring,
    streams,
    tracking,
    training,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    return {
        name: function
        for module in (
            datasets,
            applications,
            features,
            training,
            scoring,
            evaluation,
            tracking,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
