"""Plain Parquet tables that stay readable if a write is interrupted.

Overwriting a Parquet folder deletes the old rows before the new ones exist. Every write therefore
goes to a new numbered subfolder, which is committed once Spark writes its `_SUCCESS` marker. A
table supports one writer at a time.

A superseded folder is retained for `RETAINED_WRITES` more writes, for in-flight readers. The
process that wrote it then deletes it, which bounds storage for long-running streams. Folders from
earlier processes are never deleted here: `Table.superseded` lists them.
"""

import hashlib
from collections.abc import Callable, Iterable, Sequence
from itertools import islice
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.operators.joins import lookup_join, union_by_name
from smeltery.operators.ranking import latest_per_key
from smeltery.runtime import folders

DELETED = "_deleted"
PART = "_part"
RETAINED_WRITES = 4
MAX_PARTS = 16

# Number of earlier parts that stay active under each write mode; None means all. A numeric mode
# retains that many parts.
_PARTS_RETAINED_BY_MODE = {"replace": 0, "fold": 1, "add": None}
_REWRITE_THRESHOLD = 0.25

# Most of a table's bytes are random string IDs, which Zstandard halves and Snappy cannot compress.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}


def new_label() -> str:
    """Return a unique write label."""
    return uuid4().hex[:12]


def derive_label(*inputs: object) -> str:
    """Return a deterministic label by hashing a write's inputs."""
    return hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]


def _resolve_active_parts(committed_folders: Iterable[str]) -> dict[str, str]:
    """Replay the given commits and return each active part's folder by label, oldest first."""
    active_parts: dict[str, str] = {}
    for folder in committed_folders:
        _, mode, label, _ = folder.rsplit("/", 1)[1].split(".")
        num_retained = int(mode) if mode.isdigit() else _PARTS_RETAINED_BY_MODE[mode]
        if num_retained is not None:
            active_parts = dict(islice(active_parts.items(), num_retained))
        active_parts.pop(label, None)
        active_parts[label] = folder
    return active_parts


def _cluster_by_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort by `columns`, so that filters on them can skip most files."""
    return (
        df.repartitionByRange(*columns).sortWithinPartitions(*columns)
        if columns
        else df
    )


class Table:
    """A table holding the rows of the last `replace`, plus those of each subsequent `add`.

    Each write creates a part with a label of letters, digits, `_` and `-`. Rewriting a label
    supersedes its earlier rows, which makes retries idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._known_schema: dict[str, StructType] = {}

    def parts(self) -> dict[str, str]:
        """Return the folder of each active part by label, oldest first."""
        return _resolve_active_parts(self._finished_folders())

    def version(self) -> list[str]:
        """Return the folder names of the active parts. Every write changes the result."""
        return [folder.rsplit("/", 1)[1] for folder in self.parts().values()]

    def superseded(self) -> list[str]:
        """Return the folders outside the current snapshot, including uncommitted writes."""
        folder_names = (
            path.rsplit("/", 1)[1]
            for path in folders.glob(self.spark, f"{self.path}/*.*.*.*")
        )
        return [
            f"{self.path}/{name}"
            for name in sorted(set(folder_names) - set(self.version()))
        ]

    def purge(self) -> list[str]:
        """Immediately delete superseded folders written by this process, and return the rest."""
        self._release(self.superseded(), self._finished_folders())
        return self.superseded()

    def exists(self) -> bool:
        return bool(self._finished_folders())

    def read(self) -> DataFrame:
        """Return a snapshot of the table; later writes do not change the result."""
        return self.read_parts()

    def read_part(self, label: str) -> DataFrame:
        return self.read_parts([label])

    def read_parts(self, labels: Iterable[str] | None = None) -> DataFrame:
        """Read the given parts (all by default) using the schema of the latest part."""
        if labels is None:
            return self._read_folders(self._current_folders())
        parts = self.parts()
        return self._read_folders([parts[label] for label in labels])

    def labels_where(self, condition: Column) -> list[str]:
        """Return the labels of the parts with at least one row matching `condition`."""
        folder_name = "element_at(split(_metadata.file_path, '/'), -2)"
        labels_df = (
            self.read_parts()
            .filter(condition)
            .selectExpr(f"split_part({folder_name}, '.', 3)")
        )
        return sorted(label for (label,) in labels_df.distinct().collect())

    def replace(self, df: DataFrame, label: str = "all") -> None:
        """Atomically overwrite the table with `df`."""
        self._write(df, "replace", label)

    def add(self, df: DataFrame, label: str) -> None:
        """Atomically append `df`. New columns read as null in older parts."""
        self._write(df, "add", label)

    def _write(self, df: DataFrame, mode: str, label: str) -> None:
        if not label.replace("-", "").replace("_", "").isalnum():
            raise ValueError(
                f"A label holds only letters, digits, '_' and '-': {label!r}"
            )
        committed_folders = self._finished_folders()
        sequence_number = (
            int(committed_folders[-1].rsplit("/", 1)[1].split(".")[0]) + 1
            if committed_folders
            else 0
        )
        # The random suffix stops a retry from colliding with the output of an interrupted attempt.
        folder = folders.reserve_folder(
            f"{self.path}/{sequence_number:09d}.{mode}.{label}."
        )
        df.write.options(**_WRITE_OPTIONS).parquet(folder)
        self._known_schema = {folder: df.schema}
        committed_folders.append(folder)
        old_folders = committed_folders[:-RETAINED_WRITES]
        self._release(
            sorted(set(old_folders) - set(_resolve_active_parts(old_folders).values())),
            committed_folders,
        )

    def _release(
        self, superseded_folders: Iterable[str], committed_folders: list[str]
    ) -> None:
        active_parts = _resolve_active_parts(committed_folders)
        for folder in filter(folders.is_claimed, superseded_folders):
            remaining_folders = [
                other for other in committed_folders if other != folder
            ]
            # Keep a folder if deleting it would reactivate older parts.
            if _resolve_active_parts(remaining_folders) == active_parts:
                folders.delete_reserved_folder(self.spark, folder)
                committed_folders = remaining_folders

    def _read_folders(self, paths: Sequence[str]) -> DataFrame:
        latest_folder = self._current_folders()[-1]
        if latest_folder not in self._known_schema:
            self._known_schema = {
                latest_folder: self.spark.read.parquet(latest_folder).schema
            }
        reader = self.spark.read.schema(self._known_schema[latest_folder])
        return (
            reader.parquet(*paths) if paths else reader.parquet(latest_folder).limit(0)
        )

    def _current_folders(self) -> list[str]:
        if active_folders := list(self.parts().values()):
            return active_folders
        raise FileNotFoundError(f"Nothing has been written to {self.path} yet.")

    def _finished_folders(self) -> list[str]:
        markers = folders.glob(self.spark, f"{self.path}/*/_SUCCESS")
        return [f"{self.path}/{marker.split('/')[-2]}" for marker in markers]


class AppendTable(Table):
    """A table that appends batches and compacts them to stay within `max_parts` parts.

    Small recent parts are compacted together. A large older part is included only once the newer
    parts add up to at least its size. Compaction sorts the rows by the `cluster_by` columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        cluster_by: Sequence[str] = (),
        max_parts: int = MAX_PARTS,
    ):
        super().__init__(spark, path)
        self.cluster_by = cluster_by
        self.max_parts = max_parts

    def add(self, df: DataFrame, label: str) -> None:
        """Append a batch. Only the most recent batch can be safely rewritten."""
        parts = self.parts()
        if len(parts) >= self.max_parts and label not in parts:
            part_folders = list(parts.values())
            sizes = [
                folders.get_size_bytes(self.spark, folder) for folder in part_folders
            ]
            candidate_indices = (
                i for i in range(len(sizes) - 2) if sizes[i] <= sum(sizes[i + 1 :])
            )
            num_retained = next(candidate_indices, len(sizes) - 2)
            compacted_df = _cluster_by_range(
                self._read_folders(part_folders[num_retained:]), self.cluster_by
            )
            self._write(compacted_df, str(num_retained), list(parts)[-1])
        super().add(df, label)


class KeyedTable(Table):
    """A merge-on-read table that supports upserts, with one row per key. Null is a valid key.

    A merge writes only the changed rows, so its cost scales with the change rather than the table.
    On read, these delta parts override the first part, the base. The deltas are compacted once the
    table reaches `max_parts`. Tombstones are eventually dropped, unless `keep_deleted` is set.
    Compaction sorts by key, so that point lookups read only a few files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        keep_deleted: bool = False,
        max_parts: int = MAX_PARTS,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.keep_deleted = keep_deleted
        self.max_parts = max_parts

    def read(self) -> DataFrame:
        return self.read_with_deleted().filter(f"NOT {DELETED}").drop(DELETED)

    def read_with_deleted(self) -> DataFrame:
        """Return the latest row for each key, including tombstones flagged by `_deleted`."""
        base_folder, *delta_folders = self._current_folders()
        base_df = self._read_folders([base_folder])
        if not delta_folders:
            return base_df
        changed_keys_df = self._read_folders(delta_folders).select(self.keys)
        unchanged_df = lookup_join(
            base_df, changed_keys_df, self.keys, "anti", match_nulls=True
        )
        return unchanged_df.unionByName(self._last_changes(delta_folders))

    def read_among(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return `key_filter(self.read())` for a filter by key, with one shuffle of the matches."""
        df = key_filter(self.versions())
        if len(self.parts()) > 1:
            df = latest_per_key(df, self.keys, [PART])
        return df.filter(f"NOT {DELETED}").drop(DELETED, PART)

    def versions(self) -> DataFrame:
        """Return the rows of all parts. A key's current row is the one with the highest `_part`."""
        return union_by_name(
            self._read_folders([folder]).withColumn(PART, F.lit(part_index))
            for part_index, folder in enumerate(self._current_folders())
        )

    def changes_since(self, label: str) -> DataFrame | None:
        """Return the rows merged after `label`, or None if it is no longer an active part."""
        labels = list(self.parts())
        return (
            self.read_parts(labels[labels.index(label) + 1 :])
            if label in labels
            else None
        )

    def merge(
        self, changes_df: DataFrame, label: str, deleted: Column | None = None
    ) -> bool:
        """Upsert one row per changed key, deleting the keys for which `deleted` is true.

        A recently merged label is skipped, so that replaying a batch is idempotent.
        Return whether anything was written.
        """
        labels = list(self.parts())
        if label in labels:
            return False
        if len(labels) >= self.max_parts:
            self._compact(labels[-1])
        self.add(
            changes_df.withColumn(
                DELETED, F.lit(False) if deleted is None else deleted
            ),
            label,
        )
        return True

    def reset(self, df: DataFrame, label: str, deleted: Column | None = None) -> None:
        """Overwrite the table with `df` as the new base, sorted by key."""
        flagged_df = df.withColumn(
            DELETED, F.lit(False) if deleted is None else deleted
        )
        self.replace(_cluster_by_range(flagged_df, self.keys), label)

    def _last_changes(self, delta_folders: Sequence[str]) -> DataFrame:
        changes_df = self._read_folders(delta_folders)
        if len(delta_folders) == 1:
            return changes_df
        versioned_df = changes_df.withColumn("_part", F.col("_metadata.file_path"))
        return latest_per_key(versioned_df, self.keys, ["_part"]).drop("_part")

    def _compact(self, label: str) -> None:
        """Compact the deltas into one part, or into the base once they hit `_REWRITE_THRESHOLD`."""
        base_folder, *delta_folders = self._current_folders()
        delta_bytes = sum(
            folders.get_size_bytes(self.spark, folder) for folder in delta_folders
        )
        if delta_bytes < _REWRITE_THRESHOLD * folders.get_size_bytes(
            self.spark, base_folder
        ):
            self._write(
                _cluster_by_range(self._last_changes(delta_folders), self.keys),
                "fold",
                label,
            )
        else:
            df = self.read_with_deleted()
            df = df if self.keep_deleted else df.filter(f"NOT {DELETED}")
            self.replace(_cluster_by_range(df, self.keys), label)
