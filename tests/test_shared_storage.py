"""Tests that jobs write all files to shared storage, including Hadoop-only file systems."""

import pytest

from smeltery.catalog import get_all_queries
from smeltery.portable_sql import get_statement
from smeltery.runtime import folders, scratch
from smeltery.sources import landing_writer
from smeltery.sources.inventory import inventory
from tests.helpers import assert_matches_sql, assert_same_rows, get_sample_dir


@pytest.fixture(scope="module")
def mount_target(tmp_path_factory):
    return tmp_path_factory.mktemp("mounted")


@pytest.fixture(scope="module")
def mounted_folder(spark, mount_target):
    target_uri = mount_target.as_uri()
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.cluster.link./shared", target_uri
    )
    return "viewfs://cluster/shared"


@pytest.mark.parametrize(
    "name",
    ["full_refresh", "landing_inventory", "daily_orchestration", "stream_daily_usage"],
)
def test_query_runs_on_mounted_file_system(spark, mounted_folder, monkeypatch, name):
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: mounted_folder)
    data_dir = get_sample_dir("sf0.001")
    result_df = get_all_queries()[name](spark, data_dir)
    assert {file.startswith(mounted_folder) for file in result_df.inputFiles()} == {
        True
    }
    assert_matches_sql(result_df, data_dir, get_statement(name))


def test_inventory_matches_on_mounted_and_local_file_systems(
    spark, mounted_folder, mount_target
):
    file_names = [
        "a.csv",
        "_hidden",
        ".dotted",
        "notes 10:30.txt",
        "plain.gz",
        "orders/day=1/part-0.csv",
    ]
    for name, content in {
        "empty.csv": b"",
        **dict.fromkeys(file_names, b"h\n1\n2"),
    }.items():
        file = mount_target / "strays" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
    for base_dir in (mounted_folder, mount_target):
        expected = [("empty.csv", 0, 0), *((name, 5, 2) for name in file_names)]
        assert_same_rows(inventory(spark, f"{base_dir}/strays"), expected)


def test_only_unsupported_file_names_bypass_reader(
    spark, mounted_folder, mount_target, monkeypatch
):
    supported = [
        "münchen.csv",
        "a b+c%20.csv",
        "[a]{b,c}*?.csv",
        "a\\b#.tsv",
        "sub dir/no ending",
    ]
    unsupported = ["_hidden", "10:30.csv", "plain.gz", "plain.zstd", "a.csv._COPYING_"]
    for name in supported + unsupported:
        file = mount_target / "names" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(b"h\n1\n2")
    streamed, stream_bytes = [], folders.stream_bytes
    monkeypatch.setattr(
        folders,
        "stream_bytes",
        lambda *args: streamed.append(args[-1]) or stream_bytes(*args),
    )
    expected = [(name, 5, 2) for name in supported + unsupported]
    assert_same_rows(inventory(spark, f"{mounted_folder}/names"), expected)
    assert sorted(streamed) == sorted(unsupported)


def test_large_file_is_written_in_chunks(
    spark, mounted_folder, mount_target, monkeypatch
):
    chunk_counts = []

    def glob_spy(*args):
        chunk_counts.append(len(chunks := folders.glob(*args)))
        return chunks

    monkeypatch.setattr(landing_writer, "glob", glob_spy)
    lines_df = spark.range(100, -1, -1).selectExpr(
        "if(id = 100, 'small.csv', 'large.csv') AS file_name",
        "id AS line_no",
        "concat('é', id) AS line_text",
    )
    landing_writer.land_files(lines_df, f"{mounted_folder}/landed", lines_per_piece=8)
    actual = {
        file.name: file.read_text("utf-8") for file in mount_target.glob("landed/[!.]*")
    }
    assert actual == {
        "large.csv": "".join(f"é{n}\n" for n in range(100)),
        "small.csv": "é100\n",
    }
    assert sorted(chunk_counts) == [1, 13]
