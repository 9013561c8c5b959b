"""Ship library code that runs inside Python workers together with the task.

Functions handed to ``mapInPandas`` or ``applyInPandas`` may call helpers of
this library. Registering their modules to be pickled by value sends that
code with each task, so executors need only PySpark, NumPy and pandas, not
an installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when tasks are serialised."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
