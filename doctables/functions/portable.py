"""Ship Python helper modules to executors with the task.

Functions used by pandas UDFs and grouped-map operators are pickled by
reference by default, which requires the package to be installed on every
executor.  Registering a module for pickling by value embeds its code in
the task instead, so a job runs the same from an installed package, a
``--py-files`` archive or a source checkout.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
