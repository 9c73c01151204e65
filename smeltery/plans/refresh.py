"""The end-to-end pipeline: land, ingest, clean, aggregate and validate.

Silver and gold tables carry a label derived from their inputs. This lets a refresh skip tables
that are up to date and update any left stale by an interrupted job.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from smeltery.operators.expectations import Expectation
from smeltery.operators.joins import lookup_join, union_by_name
from smeltery.plans.bronze import bronze_table, ingest
from smeltery.plans.formats import FILE_FORMATS, resolve_file_format
from smeltery.plans.gold import store_summary, summary_label, summary_table
from smeltery.plans.silver import RULES, Rules, silver_table, store_silver
from smeltery.plans.validation import raise_on_failed_checks, validate
from smeltery.runtime.scratch import materialize
from smeltery.runtime.session import run_concurrently
from smeltery.sources.deliveries import DailyDeliveries
from smeltery.sources.feeds import FEEDS, Feed
from smeltery.sources.tables import derive_label
from smeltery.sources.warehouse import Warehouse


def refresh(
    warehouse: Warehouse,
    file_format: str | None = None,
    *,
    full_refresh: bool = False,
    merge: bool = False,
    rules: Rules = RULES,
) -> DataFrame:
    """Refresh all five tables from the landing folder, and return the summary.

    `file_format` only needs to be specified on an environment's first refresh. See `build_tables`
    for details on `merge`.
    """
    warehouse.prepare()
    source_factory = FILE_FORMATS[resolve_file_format(warehouse, file_format)]

    def ingest_feed(feed: Feed) -> None:
        ingest(
            warehouse,
            source_factory(warehouse.landing, feed),
            full_refresh=full_refresh,
        )

    return build_tables(warehouse, rules, merge, ingest_feed)


def build_tables(
    warehouse: Warehouse,
    rules: Rules = RULES,
    merge: bool = False,
    ingest_feed: Callable[[Feed], None] | None = None,
) -> DataFrame:
    """Update silver and gold from the bronze tables, and return the summary.

    The two feeds are processed concurrently, each calling `ingest_feed` first if given. With
    `merge`, only new loads are deduplicated and only affected customers are re-aggregated; all
    other rows are copied. This assumes later loads have later ingestion timestamps. Any other
    change to bronze or to the rules still triggers a full rebuild.
    """

    def refresh_feed(feed: Feed) -> DataFrame | None:
        if ingest_feed:
            ingest_feed(feed)
        return _update_silver(warehouse, feed, rules[feed], merge)

    gold = summary_table(warehouse)
    gold_was_current = merge and summary_label(warehouse) in gold.parts()
    affected_customers = run_concurrently(warehouse.spark, refresh_feed, FEEDS)
    if summary_label(warehouse) in gold.parts():
        gold.register()
        return gold.read()
    if gold_was_current and None not in affected_customers:
        return store_summary(
            warehouse, materialize(union_by_name(affected_customers).distinct())
        )
    return store_summary(warehouse)


def _update_silver(
    warehouse: Warehouse, feed: Feed, rules: Sequence[Expectation], merge: bool
) -> DataFrame | None:
    """Update silver from bronze. Return the affected customer IDs, or None after a full rebuild."""
    bronze = bronze_table(warehouse, feed)
    silver = silver_table(warehouse, feed)
    loads = bronze.version()
    silver_parts = silver.parts()
    label = derive_label(loads, *rules)
    if label in silver_parts:
        silver.register()
        return silver.read().select("customer_id").limit(0)

    prefix_lengths = range(len(loads) - 1, 0, -1) if merge else ()
    processed_count = next(
        (n for n in prefix_lengths if derive_label(loads[:n], *rules) in silver_parts),
        None,
    )
    if processed_count is None:
        store_silver(warehouse, feed, bronze.read(), rules, label)
        return None

    incoming_df = bronze.read_parts(list(bronze.parts())[processed_count:])
    existing_df = silver.read()
    keys = materialize(incoming_df.select(feed.key).distinct())
    unchanged_df = lookup_join(existing_df, keys, [feed.key], "anti", match_nulls=True)
    store_silver(warehouse, feed, incoming_df, rules, label, unchanged_df)
    replaced_df = lookup_join(existing_df, keys, [feed.key], "semi", match_nulls=True)
    return incoming_df.select("customer_id").union(replaced_df.select("customer_id"))


def land_deliveries(
    warehouse: Warehouse, records: Mapping[Feed, DataFrame], day: Column
) -> None:
    """Write each feed's records to the landing folder as one CSV delivery per `day`."""

    def land_feed(feed: Feed) -> None:
        DailyDeliveries(warehouse.landing, feed).write(records[feed], day)

    resolve_file_format(warehouse, "daily")
    run_concurrently(warehouse.spark, land_feed, records)


def run_daily_job(
    warehouse: Warehouse,
    records: Mapping[Feed, DataFrame],
    day: Column,
    *,
    full_refresh: bool = False,
    merge: bool = False,
) -> None:
    """Land `records`, refresh the tables and raise `ValidationError` if any check fails.

    Each step runs only if the previous one succeeded. An interrupted job is safe to rerun, as no
    delivery is loaded twice. A validation failure does not roll back the refreshed tables.
    """
    land_deliveries(warehouse, records, day)
    refresh(warehouse, full_refresh=full_refresh, merge=merge)
    raise_on_failed_checks(validate(warehouse))
