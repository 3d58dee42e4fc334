"""Helpers for shipping Python code to executors."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
