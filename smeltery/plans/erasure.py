"""Erase customers from an environment's five tables, including older table versions."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from smeltery.functions.numbers import GRAND_TOTAL_TYPE, sum_or_zero
from smeltery.operators.joins import lookup_join, rows_with, rows_without, union_by_name
from smeltery.operators.sieves import KeySieve
from smeltery.plans.bronze import bronze_table, get_loaded_files
from smeltery.plans.gold import summary_table
from smeltery.plans.silver import latest, silver_table
from smeltery.runtime.literals import create_literal_df
from smeltery.runtime.scratch import kept_on_disk, materialize, temporary_scratch_folder
from smeltery.runtime.session import run_concurrently
from smeltery.sources.feeds import FEEDS, INGESTED_AT, ORDERS
from smeltery.sources.tables import Table
from smeltery.sources.warehouse import Warehouse

_AMOUNT_COLUMN_BY_TABLE = {
    "silver_orders": "amount",
    "customer_sales_summary": "total_amount",
}


class IncompleteErasureError(Exception):
    """The tables are erased, but `folders` from earlier runs may still contain the deleted rows."""

    def __init__(self, folders: list[str]):
        self.folders = folders
        listing = "".join(f"\n  {folder}" for folder in folders)
        super().__init__(
            f"Remove these older copies, then run the erasure again:{listing}"
        )


def find_dormant_customers(
    raw_customers: DataFrame, raw_orders: DataFrame, since: datetime
) -> DataFrame:
    """Return the IDs of customers with no rows ingested at or after `since`."""
    return (
        union_by_name([raw_customers.withColumn("known", F.lit(True)), raw_orders])
        .groupBy("customer_id")
        .agg((F.bool_or("known") & (F.max(INGESTED_AT) < since)).alias("dormant"))
        .filter("dormant AND customer_id IS NOT NULL")
        .select("customer_id")
    )


def erase_customers(warehouse: Warehouse, ids: DataFrame, request: str) -> DataFrame:
    """Delete every row whose `customer_id` is in `ids`, and return a receipt per table.

    If an order's latest row is deleted, so are its other bronze rows, so that no older version
    becomes current. Each table is replaced atomically, and only if it has matching rows. Rerunning
    a `request` is idempotent: it finishes any interrupted erasure and returns the same receipt.

    Older versions written by this process are purged. The operator must remove those from earlier
    runs: while any remain, `IncompleteErasureError` lists them and no receipt is returned. Landing
    files are not modified, so a full refresh would load the rows again.
    """
    spark = warehouse.spark
    ids = materialize(
        ids.select(F.col("customer_id").cast("string")).dropna().distinct()
    )
    sieve = KeySieve.of(ids).stored()
    tables = {
        **{f"bronze_{feed.name}": bronze_table(warehouse, feed) for feed in FEEDS},
        **{f"silver_{feed.name}": silver_table(warehouse, feed) for feed in FEEDS},
        "customer_sales_summary": summary_table(warehouse),
    }

    def erase_from_table(name: str) -> DataFrame:
        table = tables[name]
        audit_log = Table(spark, f"{warehouse.home}/erasures/{name}")
        exclude_rows = (
            _exclude_customer_orders if name == "bronze_orders" else _exclude_customers
        )
        with temporary_scratch_folder(spark, "erasure") as folder:
            retained_df, match_count = exclude_rows(table.read(), ids, sieve, folder)
            deleted_count = _commit_erasure(
                table, retained_df, match_count, audit_log, request
            )
        return _build_erasure_receipt(name, deleted_count, table.read())

    # Update the file manifests first: a file must stay marked as loaded even if no rows remain.
    run_concurrently(spark, lambda feed: get_loaded_files(warehouse, feed), FEEDS)
    receipts = run_concurrently(spark, erase_from_table, tables)
    if unpurged_folders := [
        folder for table in tables.values() for folder in table.purge()
    ]:
        raise IncompleteErasureError(unpurged_folders)
    return union_by_name(receipts)


def _exclude_customers(
    rows: DataFrame, ids: DataFrame, sieve: KeySieve, folder: str
) -> tuple[DataFrame, int]:
    """Return the rows whose `customer_id` is not in `ids`, and the number of rows excluded."""
    observation = Observation()
    retained_df = rows_without(
        rows,
        ids,
        sieve,
        partial(_write_retained_rows, tally=observation, folder=folder),
    )
    return retained_df, observation.get["deleted"]


def _exclude_customer_orders(
    raw_orders: DataFrame, ids: DataFrame, sieve: KeySieve, folder: str
) -> tuple[DataFrame, int]:
    """Like `_exclude_customers`, but also exclude older versions of the customers' orders."""
    observation = Observation()

    def filter_candidates(caught: DataFrame, _: DataFrame) -> DataFrame:
        with kept_on_disk(caught):
            return _write_retained_rows(
                caught,
                ids,
                _find_customer_order_ids(ids, sieve, caught),
                tally=observation,
                folder=folder,
            )

    # Only orders that referenced one of the customers in some version can have rows to delete.
    candidate_ids = rows_with(raw_orders, ids, sieve).select("order_id")
    retained_df = rows_without(
        raw_orders,
        candidate_ids,
        KeySieve.of(candidate_ids).stored(),
        filter_candidates,
    )
    return retained_df, observation.get["deleted"]


def _find_customer_order_ids(
    ids: DataFrame, sieve: KeySieve, raw_orders: DataFrame
) -> DataFrame:
    """Return the IDs of orders whose latest row, valid or not, references one of the customers."""
    return rows_with(latest(ORDERS, raw_orders), ids, sieve).select("order_id")


def _write_retained_rows(
    caught: DataFrame, *erased: DataFrame, tally: Observation, folder: str
) -> DataFrame:
    """Write the rows that match none of the `erased` keys, and count the matches in the same pass.

    Each `erased` DataFrame is one column of distinct keys. No matching row is written to `folder`.
    """
    flagged_df = caught
    flag_columns = [f"_erased_{index}" for index in range(len(erased))]
    for keys_df, flag_col in zip(erased, flag_columns, strict=True):
        flagged_keys = keys_df.withColumn(flag_col, F.lit(True))
        flagged_df = lookup_join(
            flagged_df, flagged_keys, keys_df.columns, "left", match_nulls=True
        )
    should_delete = F.coalesce(*flag_columns, F.lit(False))
    retained_df = (
        flagged_df.observe(tally, F.count_if(should_delete).alias("deleted"))
        .filter(~should_delete)
        .drop(*flag_columns)
    )
    retained_df.write.parquet(f"{folder}/spared")
    return caught.sparkSession.read.schema(retained_df.schema).parquet(
        f"{folder}/spared"
    )


def _commit_erasure(
    table: Table,
    retained_df: DataFrame,
    deleted_count: int,
    audit_log: Table,
    request: str,
) -> int:
    """Overwrite the table if any rows were excluded, and return the request's deleted row count."""
    if deleted_count:
        audit_log.add(
            create_literal_df(table.spark, [(deleted_count,)], "deleted_rows bigint"),
            request,
        )
        # Reuse the last load's label so that a restarted ingest does not write that load again.
        table.replace(
            retained_df, max(table.parts(), key=lambda label: (len(label), label))
        )
        return deleted_count
    return (
        audit_log.read_part(request).first().deleted_rows
        if request in audit_log.parts()
        else 0
    )


def _build_erasure_receipt(
    name: str, deleted_count: int, retained_df: DataFrame
) -> DataFrame:
    amount = (
        sum_or_zero(_AMOUNT_COLUMN_BY_TABLE[name], GRAND_TOTAL_TYPE)
        if name in _AMOUNT_COLUMN_BY_TABLE
        else F.lit(None)
    )
    return retained_df.agg(
        F.lit(name).alias("table_name"),
        F.lit(deleted_count).cast("bigint").alias("deleted_rows"),
        F.count("*").alias("remaining_rows"),
        F.count_distinct("customer_id").alias("remaining_customers"),
        amount.cast(GRAND_TOTAL_TYPE).alias("remaining_amount"),
    )
