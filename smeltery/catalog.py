"""Registry of built-in queries by name. Each takes a SparkSession and a dataset directory."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

AREAS = ("plans", "quality", "sales", "identity", "monitoring", "streaming", "models")

type Query = Callable[[SparkSession, str], DataFrame]


def get_area_queries(area: str) -> dict[str, Query]:
    """Return the public functions of an area's `queries` module."""
    module = import_module(f"smeltery.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
