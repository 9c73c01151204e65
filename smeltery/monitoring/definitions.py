"""Queries over the change logs of job and flow definitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_keys_by_name_pattern(versions: DataFrame, key: str, pattern: str) -> DataFrame:
    """Return each `key` whose name ever matched `pattern`, with its count of matching `names`."""
    matching = versions.filter(F.col("name").like(pattern))
    return matching.groupBy(key).agg(F.count_distinct("name").alias("names"))


def get_current_names(versions: DataFrame, key: str, name_alias: str) -> DataFrame:
    """Return the name from the latest version of each `key`. The name may be null."""
    return versions.groupBy(key).agg(F.max_by("name", "change_time").alias(name_alias))
