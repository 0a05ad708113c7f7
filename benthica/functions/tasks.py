"""Shipping of the library's task-side Python code to executors.

A few functions run inside Spark tasks (the image decoder, running totals,
co-occurrence sums). Their modules are registered to be pickled by value,
so executors need no installed copy of this package: the functions travel
with the job, and only NumPy and PyArrow must exist on the workers.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark sends them to tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
