"""Tests for landing file writes and exactly-once ingestion. All records are synthetic."""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException
from pyspark.sql import functions as F

from smeltery.plans.bronze import bronze_table, ingest
from smeltery.plans.evolution import AddedColumnRegistry, header_to_column_name
from smeltery.quality.files import quarantine_malformed_lines
from smeltery.quality.schemas import infer_feed
from smeltery.runtime.literals import create_literal_df
from smeltery.runtime.session import settings
from smeltery.sources.datasets import read_dataset, read_raw
from smeltery.sources.deliveries import DailyDeliveries
from smeltery.sources.feeds import CUSTOMERS, FEEDS, LINEAGE_COLUMNS, ORDERS
from smeltery.sources.inventory import inventory
from smeltery.sources.landing import filter_feed_files, get_latest_file_versions
from smeltery.sources.landing_writer import land_files
from smeltery.sources.site_files import ADDED_FIELDS, SiteFiles
from smeltery.sources.standard_files import StandardFiles
from smeltery.sources.warehouse import Warehouse
from tests.helpers import (
    assert_same_rows,
    parse_timestamp,
    write_landing_file,
    to_local_path,
    normalize_rows,
    stop,
)

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"


def load(warehouse, **options):
    """Ingest the order files with a new Warehouse instance to simulate a process restart."""
    root = warehouse.home.rpartition("/")[0]
    reopened = Warehouse(warehouse.spark, root, warehouse.environment)
    return ingest(reopened, SiteFiles(reopened.landing, ORDERS), **options)


def get_evolved_columns(warehouse, **options):
    load(warehouse, **options)
    registry = AddedColumnRegistry(warehouse, ORDERS)
    registry.update()
    return registry


def order_ids(df):
    return sorted(row.order_id for row in df.collect())


def test_land_files_concatenates_chunks_byte_for_byte(spark, tmp_path):
    texts = [f"línea {n}" if n % 7 else "" for n in range(100)]
    rows = [("big.csv", n + 1, text) for n, text in enumerate(texts)] + [
        ("a.gz", 5, "plain")
    ]
    land_files(
        create_literal_df(spark, rows[::-1], LINES_SCHEMA),
        str(tmp_path),
        lines_per_piece=8,
    )
    assert sorted(os.listdir(tmp_path)) == ["a.gz", "big.csv"]
    assert (tmp_path / "big.csv").read_bytes() == "".join(
        f"{text}\n" for text in texts
    ).encode()
    assert (tmp_path / "a.gz").read_bytes() == b"plain\n"


def test_land_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(SparkRuntimeException, match="plain file name"):
        land_files(
            create_literal_df(spark, [("../out", 1, "x")], LINES_SCHEMA),
            str(tmp_path / "landing"),
        )
    assert not (tmp_path / "out").exists()


def test_inventory_lists_all_files_and_counts_rows_across_byte_ranges(spark, tmp_path):
    contents = {
        "empty": b"",
        "_hidden": b"h\n",
        "open": b"h\n1\n2",
        "long": b"h\n" + b"1\n" * 40,
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "folder").mkdir()
    (tmp_path / "folder/inner").write_bytes(b"h\n1\n")
    assert_same_rows(
        inventory(spark, str(tmp_path), bytes_per_task=4),
        [
            ("empty", 0, 0),
            ("_hidden", 2, 0),
            ("open", 5, 2),
            ("long", 82, 40),
            ("folder/inner", 4, 1),
        ],
    )


def test_ingests_only_new_file_names_regardless_of_mtime(warehouse):
    assert load(warehouse).count() == 0
    write_landing_file(warehouse, "orders_2.csv", "order_id", "a")
    write_landing_file(warehouse, "customers_2.csv", "order_id", "other feed")
    assert order_ids(load(warehouse, ingested_at=parse_timestamp("03-01"))) == ["a"]

    write_landing_file(warehouse, "orders_2.csv", "order_id", "rewritten")
    os.utime(
        write_landing_file(warehouse, "orders_1.csv", "order_id", "late"), (0, 86_400)
    )
    load(warehouse, ingested_at=parse_timestamp("03-02"))
    assert_same_rows(
        load(warehouse).select("order_id", "_source_file", "_ingested_at"),
        [
            ("a", "orders_2.csv", parse_timestamp("03-01")),
            ("late", "orders_1.csv", parse_timestamp("03-02")),
        ],
    )


def test_failure_between_write_and_checkpoint_creates_no_duplicates(warehouse):
    for name in ("a", "b"):
        write_landing_file(warehouse, f"orders_{name}.csv", "order_id", name)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            load(warehouse, after_write=stop)
        write_landing_file(warehouse, f"orders_{name}2.csv", "order_id", f"{name}2")
        load(warehouse)
    assert order_ids(load(warehouse)) == ["a", "a2", "b", "b2"]


def test_missing_checkpoint_raises_instead_of_skipping_files(warehouse, monkeypatch):
    write_landing_file(warehouse, "orders_1.csv", "order_id", "a")
    load(warehouse)
    write_landing_file(warehouse, "orders_2.csv", "order_id", "b")
    monkeypatch.setattr(
        Warehouse, "checkpoints", lambda self, name: f"{self.home}/new/{name}"
    )
    with pytest.raises(FileNotFoundError, match="full refresh"):
        load(warehouse)
    assert order_ids(load(warehouse, full_refresh=True)) == ["a", "b"]


def test_full_refresh_replaces_data_and_checkpoint_atomically(spark, warehouse):
    class FailingSource(SiteFiles):
        def records(self, batch):
            stop()

    write_landing_file(warehouse, "orders_1.csv", "order_id,gone", "old,x")
    assert "gone" in get_evolved_columns(warehouse).read().columns
    write_landing_file(warehouse, "orders_1.csv", "order_id", "new")
    with pytest.raises(StreamingQueryException):
        ingest(warehouse, FailingSource(warehouse.landing, ORDERS), full_refresh=True)
    assert order_ids(load(warehouse)) == ["old"]

    assert (
        "gone" not in get_evolved_columns(warehouse, full_refresh=True).read().columns
    )
    write_landing_file(warehouse, "orders_2.csv", "order_id", "next")
    assert order_ids(load(warehouse)) == ["new", "next"]
    assert order_ids(spark.table(bronze_table(warehouse, ORDERS).name)) == [
        "new",
        "next",
    ]


def test_added_columns_persist_when_missing_from_later_files(warehouse):
    write_landing_file(warehouse, "orders_1.csv", "order_id,channel", "a,web")
    load(warehouse)
    write_landing_file(warehouse, "orders_2.csv", "Channel,order_id", "WEB,b")
    assert_same_rows(
        get_evolved_columns(warehouse)
        .read()
        .select("order_id", "channel", header_to_column_name("Channel")),
        [("a", "web", None), ("b", None, "WEB")],
    )


def test_added_column_type_widening_preserves_existing_rows(warehouse):
    write_landing_file(
        warehouse, "orders_1.csv", "order_id,discount,code,late", "a,5,007,"
    )
    initial = get_evolved_columns(warehouse)
    assert initial.types() == {
        "code": "integer",
        "discount": "integer",
        "late": "string",
    }
    assert initial.read().select("discount", "code").collect() == [(5, 7)]

    write_landing_file(
        warehouse, "orders_2.csv", "order_id,discount,code,late", "b,2.5,x,2025-03-01"
    )
    widened = get_evolved_columns(warehouse)
    assert widened.types() == {"code": "string", "discount": "double", "late": "date"}
    assert_same_rows(
        widened.read().select("discount", "code", "late"),
        [(5.0, "007", None), (2.5, "x", date(2025, 3, 1))],
    )
    assert_same_rows(widened.read(typed=False).select("discount"), [("5",), ("2.5",)])


def test_ingests_all_fields_of_very_wide_file(warehouse):
    header = ",".join(["order_id", *(f"c{n}" for n in range(10_004))])
    write_landing_file(
        warehouse,
        "orders_wide.csv",
        header,
        ",".join(["wide", *map(str, range(10_004))]),
    )
    write_landing_file(warehouse, "orders_sound.csv", "order_id", "sound")
    added_fields = dict(load(warehouse).select("order_id", ADDED_FIELDS).collect())
    assert added_fields == {
        "sound": {},
        "wide": {f"c{n}": str(n) for n in range(10_004)},
    }


def test_files_in_subfolders_are_not_loaded(warehouse):
    for name in (
        "orders_1.csv",
        "old/orders_2.csv",
        "day=1/orders_3.csv",
        "landing/orders_4.csv",
    ):
        write_landing_file(warehouse, name, "order_id", name)
    assert order_ids(load(warehouse)) == ["orders_1.csv"]


def test_first_header_applies_to_all_file_splits(spark, warehouse):
    lines = [
        *[""] * 300,
        "amount,order_id",
        *(f"{n},o{n}" for n in range(200)),
        "amount,order_id",
    ]
    write_landing_file(warehouse, "orders_1.csv", *lines)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "128"}):
        bronze_df = load(warehouse)
    expected = [*((f"o{n}", float(n)) for n in range(200)), ("order_id", None)]
    assert_same_rows(bronze_df.select("order_id", "amount"), expected)


def test_standard_files_parse_quoted_fields_and_reject_header_mismatch(warehouse):
    source = StandardFiles(warehouse.landing, CUSTOMERS)
    lines = ["customer_id,name,email,segment\r", 'c,"Lee, ""Ann""",,SMB\r']
    write_landing_file(warehouse, "customers_a 1.csv", *lines)
    assert_same_rows(
        ingest(warehouse, source).drop("_ingested_at"),
        [("c", 'Lee, "Ann"', None, "SMB", "customers_a 1.csv")],
    )
    write_landing_file(
        warehouse, "customers_2.csv", "customer_id,email,name,segment", "d,d@x,Di,SMB"
    )
    with pytest.raises(StreamingQueryException, match="customers_2.csv"):
        ingest(warehouse, source)
    assert bronze_table(warehouse, CUSTOMERS).read().count() == 1


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_daily_delivery_round_trip(spark, awkward_dir, tmp_path, feed):
    df = read_raw(spark, awkward_dir, feed).select(feed.columns)
    deliveries = DailyDeliveries(str(tmp_path), feed)
    deliveries.write(df, F.lit(date(2025, 3, 1)))
    expected = [
        [None if value == "" else value for value in row] for row in normalize_rows(df)
    ]
    assert_same_rows(deliveries.read(spark.read).select(feed.columns), expected)


def test_daily_delivery_overwrites_only_matching_partition(spark, tmp_path):
    deliveries = DailyDeliveries(str(tmp_path), CUSTOMERS)
    for day, customer_id in ((1, "kept"), (2, "replaced"), (2, "new")):
        df = create_literal_df(
            spark, [(customer_id, None, None, None)], CUSTOMERS.schema
        )
        deliveries.write(df, F.lit(date(2025, 3, day)))
    assert_same_rows(
        deliveries.read(spark.read).select("customer_id", "_source_file"),
        [("kept", "customers_20250301"), ("new", "customers_20250302")],
    )
    (file,) = Path(deliveries.folder).glob("day=20250302/*.csv")
    assert file.read_text() == "customer_id,name,email,segment\nnew,,,\n"


def test_unknown_feed_is_ingested_with_saved_inferred_schema(warehouse):
    def load_returns():
        feed = infer_feed(warehouse, "returns", key="n")
        return ingest(warehouse, SiteFiles(warehouse.landing, feed)).drop(
            *LINEAGE_COLUMNS
        )

    write_landing_file(warehouse, "returns_1.csv", "n,x,day,text", "1,2,2025-03-01,3")
    write_landing_file(warehouse, "returns_2.csv", "n,x,day,text", "-4,5.5,, 6")
    types = [data_type for _, data_type in load_returns().drop(ADDED_FIELDS).dtypes]
    assert types == ["bigint", "double", "date", "string"]
    write_landing_file(warehouse, "returns_3.csv", "x,n,note", "7,damaged,new")
    assert_same_rows(
        load_returns(),
        [
            (1, 2.0, date(2025, 3, 1), "3", {}),
            (-4, 5.5, None, " 6", {}),
            (None, 7.0, None, None, {"note": "new"}),
        ],
    )


def test_every_data_line_is_accepted_or_quarantined(spark, awkward_dir, warehouse):
    lines_df = get_latest_file_versions(
        read_dataset(spark, awkward_dir, "landing_lines")
    )
    line_keys = (
        quarantine_malformed_lines(warehouse, lines_df)
        .select("file_name", "line_no")
        .collect()
    )
    for feed in FEEDS:
        accepted_df = warehouse.table("bronze", f"accepted_{feed.name}").read()
        line_keys += accepted_df.select("_source_file", "line_no").collect()
    non_blank_df = (
        filter_feed_files(lines_df)
        .filter("trim(line_text) != ''")
        .select("file_name", "line_no")
    )
    assert_same_rows(
        line_keys,
        non_blank_df.exceptAll(non_blank_df.groupBy("file_name").min("line_no")),
    )
    assert not to_local_path(warehouse.landing).exists()
