"""Incremental upserts that keep silver and gold current without a full rebuild."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.numbers import TOTAL_TYPE
from smeltery.operators.expectations import passes_drop_rules
from smeltery.operators.joins import lookup_join, build_key_filter, union_by_name
from smeltery.plans.gold import (
    COMPLETED,
    aggregate_completed_orders,
    build_summary_from_totals,
)
from smeltery.plans.silver import RULES, latest, normalize_values, typed
from smeltery.runtime.session import run_concurrently
from smeltery.sources.feeds import CUSTOMERS, FEEDS, ORDERS, SOURCE_FILE, Feed
from smeltery.sources.tables import DELETED, PART, KeyedTable, new_label

PREVIOUS = "_previous"

_CUSTOMER_DAY_KEYS = ["customer_id", "order_date"]
_ADDITIVE_MEASURES = {
    "total_amount": TOTAL_TYPE,
    "sale_count": "bigint",
    "order_count": "bigint",
}


class CleanTable:
    """A feed's silver table, with idempotent upserts that tolerate out-of-order deliveries.

    If a key's latest row is invalid, it is kept as a tombstone so that a late-arriving older row
    cannot restore the key. Each written row also stores the version it replaced in `_previous`,
    so downstream jobs can retract the old values.
    """

    def __init__(self, spark: SparkSession, path: str, feed: Feed):
        self.feed = feed
        self.stored = KeyedTable(spark, path, [feed.key], keep_deleted=True)

    def read(self) -> DataFrame:
        return normalize_values(self.feed, self.stored.read().drop(PREVIOUS))

    def read_among(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return normalize_values(
            self.feed, self.stored.read_among(key_filter).drop(PREVIOUS)
        )

    def merge(self, raw_df: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert raw rows into the table, and return the changed rows.

        A single shuffle groups incoming rows with the stored versions of their keys. Most
        unrelated rows are filtered out beforehand.
        """
        label = label or new_label()
        key = self.feed.key
        version_order = self.feed.version_order
        incoming_df = typed(self.feed, raw_df)
        if self.stored.exists():
            existing_df = build_key_filter(raw_df.select(key), exact=False)(
                self.stored.versions()
            )
        else:
            existing_df = incoming_df.limit(0).withColumns(
                {DELETED: F.lit(False), PART: F.lit(0)}
            )
        candidates = incoming_df.select(key, F.struct(*version_order).alias("row"))
        changes = (
            union_by_name([candidates, self._as_previous(existing_df, PART)])
            .groupBy(key)
            .agg(F.max("row").alias("row"), F.max_by(PREVIOUS, PART).alias(PREVIOUS))
            .select(key, "row.*", PREVIOUS)
            .select(*incoming_df.columns, PREVIOUS)
        )
        is_newer = F.struct(*version_order) > F.struct(
            *(f"{PREVIOUS}.{column}" for column in version_order)
        )
        return self._store(changes.filter(is_newer), label)

    def forget_file(self, file_name: str, remaining_df: DataFrame) -> DataFrame:
        """Revert keys whose current row came from `file_name` to their latest in `remaining_df`.

        A key with no remaining rows gets a row of nulls, which any future delivery supersedes.
        """
        join_keys = [self.feed.key]
        affected_df = self.stored.read_with_deleted().filter(
            F.col(SOURCE_FILE) == file_name
        )
        candidates = lookup_join(
            remaining_df,
            affected_df.select(join_keys),
            join_keys,
            "semi",
            match_nulls=True,
        )
        fallback_df = latest(self.feed, candidates)
        changes = lookup_join(
            self._as_previous(affected_df),
            fallback_df,
            join_keys,
            "left",
            match_nulls=True,
        )
        return self._store(changes.select(*fallback_df.columns, PREVIOUS), new_label())

    def _as_previous(self, existing_df: DataFrame, *extra_columns: str) -> DataFrame:
        previous = F.struct(*self.feed.version_order, DELETED).alias(PREVIOUS)
        return existing_df.select(self.feed.key, previous, *extra_columns)

    def _store(self, changes: DataFrame, label: str) -> DataFrame:
        write = self.stored.merge if self.stored.exists() else self.stored.reset
        write(changes, label, deleted=~passes_drop_rules(RULES[self.feed]))
        return self.stored.read_part(label)


class SalesSummary:
    """The gold sales summary and its two upstream silver tables, maintained incrementally.

    Order changes update a table of sales per customer and order date, from which only affected
    customers are re-aggregated. All lookups use the table's sort key, so a small batch reads only
    a small part of each table, even if it affects the largest customer.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.silver = {
            feed: CleanTable(spark, f"{folder}/{feed.name}", feed) for feed in FEEDS
        }
        self.days = KeyedTable(spark, f"{folder}/days", _CUSTOMER_DAY_KEYS)
        self.stored = KeyedTable(spark, f"{folder}/summary", ["customer_id"])

    def read(self) -> DataFrame:
        return self.stored.read().select("customer_id", "new.*")

    def apply(
        self, raw_feeds: Mapping[Feed, DataFrame], label: str | None = None
    ) -> DataFrame:
        """Merge a batch from both feeds, and return the stored change records.

        Each record has `customer_id`, `change_type`, and `old` and `new` structs holding the other
        summary columns. To recover from an interrupted run, reapply the batch.
        """
        label = label or new_label()

        def merge_feed(feed: Feed) -> None:
            self.silver[feed].merge(raw_feeds[feed], label)
            if feed == ORDERS:
                self._adjust_days(label)

        run_concurrently(self.spark, merge_feed, FEEDS)
        customers = self.silver[CUSTOMERS].read()
        daily_sales = self.days.read()
        old_summary = (
            self.read()
            if self.stored.exists()
            else _summarize_daily_sales(customers, daily_sales).limit(0)
        )
        pending_changes = [
            _read_pending_changes(self.stored, table)
            for table in (self.silver[CUSTOMERS].stored, self.days)
        ]
        if None not in pending_changes:
            customer_filter = build_key_filter(
                union_by_name(df.select("customer_id") for df in pending_changes),
                exact=False,
            )
            customers = self.silver[CUSTOMERS].read_among(customer_filter)
            daily_sales = self.days.read_among(customer_filter)
            old_summary = self.stored.read_among(customer_filter).select(
                "customer_id", "new.*"
            )
        write = self.stored.merge if self.stored.exists() else self.stored.reset
        write(
            _diff_summaries(
                old_summary, _summarize_daily_sales(customers, daily_sales)
            ),
            label,
            deleted=F.isnull("new"),
        )
        return self.stored.read_part(label).drop(DELETED)

    def _adjust_days(self, label: str) -> None:
        changes = _read_pending_changes(self.days, self.silver[ORDERS].stored)
        if changes is None:
            self.days.reset(_aggregate_daily_sales(self.silver[ORDERS].read()), label)
            return
        current_orders = changes.filter(f"NOT {DELETED}")
        previous_orders = changes.select("order_id", f"{PREVIOUS}.*").filter(
            f"NOT {DELETED}"
        )
        additions = _aggregate_daily_sales(current_orders)
        retractions = _aggregate_daily_sales(previous_orders)
        deltas = additions.union(
            retractions.withColumns({name: -F.col(name) for name in _ADDITIVE_MEASURES})
        )
        existing_df = self.days.read_among(
            build_key_filter(_get_affected_customer_days(changes), exact=False)
        )
        adjusted_df = (
            union_by_name([deltas.withColumn("moved", F.lit(True)), existing_df])
            .groupBy(_CUSTOMER_DAY_KEYS)
            .agg(*_sum_exprs(), F.bool_or("moved").alias("moved"))
        )
        self.days.merge(
            adjusted_df.filter("moved").drop("moved"), label, F.col("sale_count") == 0
        )


def _read_pending_changes(target: KeyedTable, source: KeyedTable) -> DataFrame | None:
    """Return changes in `source` since the last batch applied to `target`, or None if unknown."""
    labels = list(target.parts())
    return source.changes_since(labels[-1]) if labels else None


def _get_affected_customer_days(changes: DataFrame) -> DataFrame:
    """Return the customer ID and date of each sale added or retracted by the order changes."""
    columns = [*_CUSTOMER_DAY_KEYS, "status", DELETED]
    current = F.struct(*columns)
    previous = F.struct(*(f"{PREVIOUS}.{column}" for column in columns))
    versions = changes.select(F.inline(F.array(current, previous)))
    return versions.filter(f"{COMPLETED} AND NOT {DELETED}").select(_CUSTOMER_DAY_KEYS)


def _sum_exprs() -> list[Column]:
    return [
        F.sum(name).cast(data_type).alias(name)
        for name, data_type in _ADDITIVE_MEASURES.items()
    ]


def _aggregate_daily_sales(orders: DataFrame) -> DataFrame:
    return aggregate_completed_orders(orders, "order_date").select(
        *_CUSTOMER_DAY_KEYS, *_ADDITIVE_MEASURES
    )


def _summarize_daily_sales(customers: DataFrame, daily_sales: DataFrame) -> DataFrame:
    totals = daily_sales.groupBy("customer_id").agg(
        *_sum_exprs(), F.max("order_date").alias("last_order_date")
    )
    return build_summary_from_totals(customers, totals)


def _diff_summaries(old_summary: DataFrame, new_summary: DataFrame) -> DataFrame:
    value_struct = F.struct(*new_summary.drop("customer_id").columns)
    return (
        old_summary.select("customer_id", value_struct.alias("old"))
        .join(
            new_summary.select("customer_id", value_struct.alias("new")),
            "customer_id",
            "full",
        )
        .filter("NOT old <=> new")
        .withColumn(
            "change_type",
            F.expr("if(old IS NULL, 'insert', if(new IS NULL, 'delete', 'update'))"),
        )
    )
