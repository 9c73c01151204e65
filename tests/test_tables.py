"""Tests for table storage, catalog entries and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from smeltery.runtime import folders
from smeltery.runtime.literals import create_literal_df
from smeltery.runtime.scratch import materialize, new_scratch_path
from smeltery.sources.tables import RETAINED_WRITES, AppendTable, KeyedTable, Table
from smeltery.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows


def create_key_value_df(spark, *rows):
    return create_literal_df(spark, rows, "key string, value int")


def test_failed_write_leaves_table_readable(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(create_key_value_df(spark, ("a", 1)))
    failing_df = spark.range(4).selectExpr(
        "'b' AS key", "if(id = 3, raise_error('lost'), 2) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert_same_rows(Table(spark, str(tmp_path)).read(), [("a", 1)])
    table.replace(create_key_value_df(spark, ("c", 3)))
    assert_same_rows(table.read(), [("c", 3)])


def test_reads_are_snapshot_isolated_and_reused_label_overwrites_batch(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.add(create_key_value_df(spark, ("a", 1)), "first")
    snapshot_df = table.read()
    table.add(create_key_value_df(spark, ("b", 2)), "second")
    table.add(
        create_key_value_df(spark, ("b", 3)).withColumn("note", F.lit("new")), "second"
    )
    assert_same_rows(snapshot_df, [("a", 1)])
    assert_same_rows(
        Table(spark, str(tmp_path)).read(), [("a", 1, None), ("b", 3, "new")]
    )
    assert table.labels_where(F.col("key") == "b") == ["second"]
    assert len(table.superseded()) == 1
    with pytest.raises(ValueError, match="label"):
        table.add(snapshot_df, "../elsewhere")


@pytest.mark.parametrize("keep_deleted", [False, True])
def test_compaction_preserves_merge_results(spark, tmp_path, keep_deleted):
    table = KeyedTable(spark, str(tmp_path), ["key"], keep_deleted, max_parts=3)
    batches = [
        {"a": 1, "b": 1, None: 1},
        {"a": 2, None: 2},
        {"b": None, "c": 3, None: 3},
        {"a": None},
        {"a": 5, None: None},
    ]
    expected = {}
    for batch_id, batch in enumerate(batches):
        assert table.merge(
            create_key_value_df(spark, *batch.items()),
            f"b{batch_id}",
            F.isnull("value"),
        )
        assert not table.merge(
            create_key_value_df(spark, ("replayed", 0)), f"b{batch_id}"
        )
        expected |= batch
        assert_same_rows(
            table.read(), [row for row in expected.items() if row[1] is not None]
        )
        assert len(table.parts()) <= 3
    assert table.read_with_deleted().filter("key = 'b'").count() == keep_deleted


def test_directory_count_stays_bounded_across_batches(spark, tmp_path):
    append_table = AppendTable(spark, f"{tmp_path}/appended", ["value"], max_parts=4)
    overwrite_table = Table(spark, f"{tmp_path}/replaced")
    for batch_id in [*range(20), 19]:
        append_table.add(
            create_key_value_df(spark, ("a", batch_id)), f"batch-{batch_id}"
        )
        overwrite_table.replace(create_key_value_df(spark, ("a", batch_id)))
    assert_same_rows(append_table.read(), [("a", batch_id) for batch_id in range(20)])
    assert len(append_table.parts()) <= 4 and overwrite_table.read().collect() == [
        ("a", 19)
    ]
    assert len(list(Path(append_table.path).iterdir())) <= 4 + RETAINED_WRITES
    assert len(list(Path(overwrite_table.path).iterdir())) == 1 + RETAINED_WRITES


def test_purge_lists_but_never_deletes_directories_from_previous_runs(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path))
    table.replace(create_key_value_df(spark, ("earlier run", 1)), "old")
    previous_run_dir = table.parts()["old"]
    monkeypatch.setattr(folders, "_claimed", set())
    table.replace(create_key_value_df(spark, ("this run", 2)))
    table.add(create_key_value_df(spark, ("this run", 3)), "all")
    assert previous_run_dir in table.purge() and table.read().collect() == [
        ("this run", 3)
    ]
    table.replace(create_key_value_df(spark, ("this run", 4)))
    assert table.purge() == [previous_run_dir]


def test_catalog_reflects_overwrites_appends_and_schema_evolution(spark, warehouse):
    overwrite_table = warehouse.table("gold", "t", "It's a test")
    append_table = warehouse.table("bronze", "t")
    for table in (overwrite_table, append_table):
        table.replace(create_key_value_df(spark, ("a", 1)))
        assert_same_rows(spark.table(table.name).select("key"), [("a",)])
        table.replace(create_key_value_df(spark, ("b", 2)))
    append_table.add(
        create_key_value_df(spark, ("c", 3)).withColumn("note", F.lit("new")), "more"
    )
    assert_same_rows(spark.table(overwrite_table.name), [("b", 2)])
    assert_same_rows(
        spark.table(append_table.name).drop("_load"), [("b", 2, None), ("c", 3, "new")]
    )
    assert spark.catalog.getTable(overwrite_table.name).description == "It's a test"


@pytest.mark.parametrize("environment", ["", "../prod", "dev; DROP", "Prod"])
def test_rejects_invalid_environment_name(spark, tmp_path, environment):
    with pytest.raises(ValueError, match="environment"):
        Warehouse(spark, str(tmp_path), environment)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    (file,) = materialize(create_key_value_df(spark, ("a", 1))).inputFiles()
    assert file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "test")
