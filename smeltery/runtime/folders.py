"""Folder operations on any file system accessible from the cluster."""

from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from urllib.parse import urlsplit
from uuid import uuid4

import pyarrow.fs
from pyspark.sql import SparkSession

BUFFER_BYTES = 8 << 20

# Maps Hadoop URI schemes to Arrow URI schemes for the file systems Arrow supports.
_ARROW_SCHEMES = {
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
    "hdfs": "hdfs",
}

# Folders reserved by this process and not yet deleted.
_claimed: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, including its file system scheme."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a new folder under `parent` that is deleted when the application exits."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, f"{parent}/{name}")
    if filesystem.exists(hadoop_path):
        raise FileExistsError(hadoop_path.toString())
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return filesystem.makeQualified(hadoop_path).toString()


@contextmanager
def passing_folder(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Create a temporary folder under `parent` that is deleted when the context exits."""
    filesystem, hadoop_path = _resolve_hadoop_path(
        spark, f"{parent}/{purpose}-{uuid4().hex}"
    )
    filesystem.mkdirs(hadoop_path)
    try:
        yield filesystem.makeQualified(hadoop_path).toString()
    finally:
        filesystem.delete(hadoop_path, True)


def reserve_folder(prefix: str) -> str:
    """Reserve a unique folder path for this process by appending a random suffix to `prefix`."""
    folder = prefix + uuid4().hex[:12]
    _claimed.add(folder)
    return folder


def is_claimed(folder: str) -> bool:
    return folder in _claimed


def delete_reserved_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder reserved by this process. Raise `KeyError` for any other folder."""
    _claimed.remove(folder)
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    filesystem.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def encode_path(spark: SparkSession, path: str) -> str:
    """Return `path` without scheme or authority, percent-encoded as in Spark's file metadata."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().getRawPath()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, which must not exist yet."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def stream_bytes(spark: SparkSession, folder: str, name: str) -> Iterator[bytes]:
    """Read a file in chunks, regardless of its name, size or file system."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
    filesystem, hadoop_path = _resolve_hadoop_path(
        spark, filesystem.resolvePath(hadoop_path).toString()
    )
    if filesystem.getClass().getName().endswith(".LocalFileSystem"):
        # LocalFileSystem's checksum file lookup fails if the name contains a colon.
        filesystem = filesystem.getRawFileSystem()
    with closing(filesystem.open(hadoop_path)) as stream:
        while chunk := stream.readNBytes(BUFFER_BYTES):
            yield bytes(chunk)


def build_compression_predicate(spark: SparkSession) -> Callable[[str], bool]:
    """Return a predicate that checks whether a file name matches a Hadoop compression codec."""
    hadoop = spark._jvm.org.apache.hadoop
    codecs = hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    )
    to_path = hadoop.fs.Path
    return lambda name: codecs.getCodec(to_path(f"/{name}")) is not None


def list_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    """Recursively yield each file's relative path and size, including hidden and empty files."""
    if not exists(spark, folder):
        return
    if arrow_location := get_arrow_filesystem(spark, folder):
        filesystem, root = arrow_location
        listing = filesystem.get_file_info(pyarrow.fs.FileSelector(root))
        entries = ((entry.base_name, entry.is_file, entry.size) for entry in listing)
    else:
        filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
        listing = filesystem.listStatus(hadoop_path)
        entries = (
            (entry.getPath().getName(), entry.isFile(), entry.getLen())
            for entry in listing
        )
    for name, is_file, size in entries:
        if is_file:
            yield name, size
        elif not name.startswith(("_", ".")):
            yield from (
                (f"{name}/{path}", n)
                for path, n in list_files(spark, f"{folder}/{name}")
            )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        entry.getPath().toString() for entry in filesystem.globStatus(hadoop_path) or ()
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, overwriting any existing file at `target`."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, source)
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileUtil.rename(filesystem, hadoop_path, hadoop.Path(target), options)


def concat_files(spark: SparkSession, sources: list[str], target: str) -> None:
    """Concatenate the source files into `target`, which must not exist yet."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, target)
    with closing(filesystem.create(hadoop_path, False)) as dst:
        for source in sources:
            filesystem, hadoop_path = _resolve_hadoop_path(spark, source)
            with closing(filesystem.open(hadoop_path)) as src:
                spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                    src, dst, BUFFER_BYTES
                )


def get_arrow_filesystem(
    spark: SparkSession, path: str
) -> tuple[pyarrow.fs.FileSystem, str] | None:
    """Return an Arrow file system for Python tasks and `path` within it, or None if unsupported.

    Connection errors from a supported file system are propagated.
    """
    uri = qualify_path(spark, path)
    scheme = urlsplit(uri).scheme
    location = uri.removeprefix(f"{scheme}:")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), location
    if scheme not in _ARROW_SCHEMES:
        return None
    try:
        return pyarrow.fs.FileSystem.from_uri(f"{_ARROW_SCHEMES[scheme]}:{location}")
    except OSError as error:
        if "Unable to load lib" not in str(error):
            raise
        return None
