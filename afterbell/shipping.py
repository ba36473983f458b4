"""Helpers for serializing the library's few Python task functions for the executors."""

import sys
from collections.abc import Callable

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Register a module or package to be pickled by value, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def pickled_by_value[Function: Callable](func: Function) -> Function:
    """Mark `func` and the helpers in its module to be pickled by value."""
    register_pickle_by_value(func.__module__)
    return func
