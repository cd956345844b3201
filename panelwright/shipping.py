"""Make functions that run in Python workers independent of how the package is installed.

Grouped-map and pandas UDFs are serialised with cloudpickle.  By default a
function from an importable module is sent by reference, which fails on
executors where this package is not installed.  Registering a module to be
pickled *by value* sends its code along with the task instead.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle this package (which holds ``module_name``) by value when sent to workers.

    The whole package is registered, because a shipped module's globals may
    refer to its sibling modules.
    """
    package = sys.modules[module_name.split(".")[0]]
    try:
        cloudpickle.register_pickle_by_value(package)
    except ValueError:
        pass
