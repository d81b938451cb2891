"""Serialization of the Python helpers that run on executors."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that they ship with the tasks that use them.

    Executors then need numpy and pyarrow, but don't need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
