"""Roll back a single bad delivery from the bronze and silver tables."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.plans.upserts import CleanTable
from smeltery.sources.feeds import SOURCE_FILE
from smeltery.sources.tables import Table


def roll_back_delivery(
    file_name: str, bronze: Table, silver: CleanTable, quarantine: Table
) -> DataFrame:
    """Move a file's rows from `bronze` to `quarantine`, repair `silver`, and return its changes.

    Only loads containing the file are rewritten, and only keys whose latest row came from it are
    recomputed. Bronze is updated last, so an interrupted rollback is safe to retry, and rerunning
    a completed one is a no-op. The landed file is left in place, so a full refresh will reload it
    unless it is corrected or removed first.
    """
    is_from_file = F.col(SOURCE_FILE) == file_name
    if bronze.read().filter(is_from_file).isEmpty():
        return silver.stored.read_parts([])
    changes = silver.forget_file(file_name, bronze.read().filter(~is_from_file))
    roll_back_bronze_delivery(file_name, bronze, quarantine)
    return changes


def roll_back_bronze_delivery(file_name: str, bronze: Table, quarantine: Table) -> None:
    """Move a file's rows from `bronze` to `quarantine`, forcing a rebuild on the next refresh."""
    is_from_file = F.col(SOURCE_FILE) == file_name
    file_digest = hashlib.sha256(file_name.encode()).hexdigest()[:16]
    for label in bronze.labels_where(is_from_file):
        quarantine.add(
            bronze.read_part(label).filter(is_from_file), f"{file_digest}-{label}"
        )
        bronze.add(bronze.read_part(label).filter(~is_from_file), label)


def describe_order_changes(changes: DataFrame) -> DataFrame:
    """Report whether a rollback removed, restored or reverted each order's silver row."""
    return changes.filter("NOT (_previous._deleted AND _deleted)").selectExpr(
        "order_id",
        "if(_deleted, 'removed', if(_previous._deleted, 'restored', 'reverted')) AS action",
        "if(_previous._deleted, NULL, _previous.amount) AS amount_before",
        "if(_deleted, NULL, amount) AS amount_after",
        "if(_deleted, NULL, _source_file) AS source_file_after",
    )
