"""Ship the library's Python task code with each task.

Grouped pandas functions and pandas UDFs run in Python workers on the
executors. Registering their modules for by-value pickling sends the code
with the task, so executors only need PySpark, pandas and numpy installed,
not this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
