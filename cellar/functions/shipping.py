"""Make a module's Python functions travel to executors by value.

Functions handed to ``mapInPandas`` are pickled by reference when their module is importable on
the driver; executors started without this package on their path could not load them. Modules
that define such functions register themselves here so that Spark ships their code with the task.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
