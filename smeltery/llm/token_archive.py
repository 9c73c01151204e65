"""On-disk storage for token ids, compressed per document with a shared Zstandard dictionary.

Short documents compress poorly on their own. The dictionary compensates for this while still
allowing any document to be fetched with one small read. An archive is a directory containing:

    dictionary.zstd   the dictionary, trained on serialized id arrays
    frames/*.zst      one Zstandard frame of little-endian ids per document, in `doc_id` order
    index/            Parquet: `doc_id`, `start`, `n_tokens`, `file`, `offset`, `length`
    manifest.json     dictionary and tokenizer SHA-256 digests and the id type; written last
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import chain, pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.llm.arrays import (
    binary_rows,
    list_rows,
    lengths_to_offsets,
    to_python_list,
    runs,
)
from smeltery.llm.documents import bounded_sample, doc_key, sanitize_text
from smeltery.llm.tasks import CHUNK_BYTES, Columns, chunks, map_chunks, map_partitions
from smeltery.llm.word_tokenizer import load_tokenizer
from smeltery.llm.workspace import workspace
from smeltery.runtime.folders import (
    make_folder,
    get_arrow_filesystem,
    read_bytes,
    write_bytes,
)

_ENCODE_CHUNK_BYTES = 4 << 20
_READ_TASK_BYTES = 32 << 20
_INDEX_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, file string, offset bigint, length bigint"

type Folder = tuple[pyarrow.fs.FileSystem, str]


@dataclass(frozen=True)
class CompressionConfig:
    """Zstandard compression settings.

    The dictionary is trained on at most `sample_documents` texts of up to `sample_bytes` each.
    """

    level: int = 3
    dictionary_bytes: int = 110 << 10
    sample_documents: int = 2000
    sample_bytes: int = 8 << 10


@dataclass(frozen=True)
class _TokenSerializer:
    """Tokenizes each text, appends the end token id, and serializes the ids to bytes."""

    tokenizer: str
    end_id: int
    id_type: str

    def __call__(self, texts: pa.Array) -> list[bytes]:
        ids, offsets = load_tokenizer(self.tokenizer).encode(texts)
        ids = np.insert(ids.astype(self.id_type), offsets[1:], self.end_id)
        return to_python_list(binary_rows(ids, offsets + np.arange(len(offsets))))


class TokenArchive:
    """Reader for a completed archive. Validates the dictionary checksum when opened."""

    def __init__(self, spark: SparkSession, path: str):
        self.manifest = json.loads(read_bytes(spark, f"{path}/manifest.json"))
        self.dictionary = read_bytes(spark, f"{path}/dictionary.zstd")
        if sha256(self.dictionary).hexdigest() != self.manifest["dictionary_sha256"]:
            raise ValueError(f"The dictionary in {path} does not match its manifest.")
        self.index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
        self._frames = _get_frames_folder(spark, path)

    def read(self, where: Column | str = "true", as_bytes: bool = False) -> DataFrame:
        """Return `doc_id`, `start` and `ids` for the index rows matching `where`.

        Only the matching frames are read. `ids` is an array, or packed little-endian unsigned
        32-bit integers if `as_bytes` is set.
        """
        n_partitions = self.manifest["frame_bytes"] // _READ_TASK_BYTES
        n_partitions += self.index.sparkSession.sparkContext.defaultParallelism
        index_df = self.index.filter(where).repartitionByRange(n_partitions, "start")
        read_partition = partial(
            _read_frames,
            self._frames,
            self.dictionary,
            self.manifest["id_type"],
            as_bytes,
        )
        schema = (
            f"doc_id bigint, start bigint, ids {'binary' if as_bytes else 'array<int>'}"
        )
        return map_partitions(
            index_df.sortWithinPartitions("start"), read_partition, schema
        )


def write_token_archive(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    compression: CompressionConfig = CompressionConfig(),
) -> TokenArchive:
    """Encode each input row with a `tokenizers` file, append `end_id`, and write a new archive.

    Rows are sorted by ascending `doc_id`, with nulls last and ties broken by text hash. `start` is
    each row's global token offset. Duplicate rows are preserved, null or empty text is stored as
    just `end_id`, and other columns are ignored. Empty input produces an empty index.

    Each task attempt writes its own file, and the index references only successful attempts, so a
    lost executor can leave an orphaned file but cannot corrupt the archive.
    """
    spark = docs.sparkSession
    frames_folder = _get_frames_folder(spark, path)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_type = (
        "<u2"
        if max(load_tokenizer(tokenizer_json).highest_id, end_id) < 1 << 16
        else "<u4"
    )
    serialize = _TokenSerializer(tokenizer_json, end_id, id_type)
    texts_df = docs.select(doc_key(), sanitize_text())

    dictionary = _train_dictionary(texts_df, serialize, compression)
    write_bytes(spark, f"{path}/dictionary.zstd", dictionary)
    make_folder(spark, f"{path}/frames")
    write_partition = partial(
        _write_frames, frames_folder, dictionary, compression.level, serialize
    )
    sorted_df = texts_df.repartitionByRange("doc").sortWithinPartitions("doc")
    with workspace(spark, "token-archive") as scratch:
        index_df, frame_bytes = scratch.store_measured(
            map_partitions(
                sorted_df.select("doc.doc_id", "text"),
                write_partition,
                f"{_INDEX_SCHEMA}, part int",
            ),
            F.sum("length"),
        )
        _with_global_starts(index_df).write.parquet(f"{path}/index")

    manifest = {
        "dictionary_sha256": sha256(dictionary).hexdigest(),
        "tokenizer_sha256": sha256(tokenizer_json.encode()).hexdigest(),
        "id_type": id_type,
        "end_id": end_id,
        "frame_bytes": frame_bytes or 0,
    }
    write_bytes(spark, f"{path}/manifest.json", json.dumps(manifest, indent=2).encode())
    return TokenArchive(spark, path)


def _get_frames_folder(spark: SparkSession, path: str) -> Folder:
    folder = get_arrow_filesystem(spark, f"{path}/frames")
    if folder is None:
        raise ValueError(
            f"An archive needs a store that Arrow can open, which {path} is not on."
        )
    return folder


def _train_dictionary(
    texts_df: DataFrame, serialize: _TokenSerializer, compression: CompressionConfig
) -> bytes:
    short_texts_df = texts_df.filter(F.octet_length("text") <= compression.sample_bytes)
    sample_df = bounded_sample(
        short_texts_df, compression.sample_documents, "doc"
    ).select("text")
    serialized_df = map_chunks(
        sample_df, lambda chunk: {"ids": serialize(chunk["text"])}, "ids binary"
    )
    samples = sorted(to_python_list(serialized_df.toArrow()["ids"]))
    # Training needs more data than the dictionary size. Otherwise, use the raw samples directly.
    if len(samples) < 10 or sum(map(len, samples)) <= compression.dictionary_bytes:
        return b"".join(samples)[: compression.dictionary_bytes]
    dictionary = zstandard.train_dictionary(
        compression.dictionary_bytes, samples, level=compression.level
    )
    return dictionary.as_bytes()


def _write_frames(
    folder: Folder,
    dictionary: bytes,
    level: int,
    serialize: _TokenSerializer,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Write one partition's file and yield its index rows with partition-local `start` offsets."""
    chunk_iter = chunks(batches, _ENCODE_CHUNK_BYTES)
    first_chunk = next(chunk_iter, None)
    if first_chunk is None:
        return
    filesystem, base_path = folder
    partition_id = TaskContext.get().partitionId()
    filename = f"{partition_id:07d}-{uuid4().hex[:12]}.zst"
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    bytes_per_id = np.dtype(serialize.id_type).itemsize
    token_offset = 0
    byte_offset = 0
    with filesystem.open_output_stream(
        f"{base_path}/{filename}", compression=None
    ) as file:
        for chunk in chain([first_chunk], chunk_iter):
            payloads = serialize(chunk["text"])
            frames = [compressor.compress(ids) for ids in payloads]
            file.write(b"".join(frames))
            token_offsets = token_offset + lengths_to_offsets(
                np.array([len(ids) // bytes_per_id for ids in payloads])
            )
            byte_offsets = byte_offset + lengths_to_offsets(
                np.array([len(frame) for frame in frames])
            )
            token_offset, byte_offset = token_offsets[-1], byte_offsets[-1]
            yield {
                "doc_id": chunk["doc_id"],
                "start": token_offsets[:-1],
                "n_tokens": np.diff(token_offsets),
                "file": [filename] * len(chunk),
                "offset": byte_offsets[:-1],
                "length": np.diff(byte_offsets),
                "part": [partition_id] * len(chunk),
            }


def _with_global_starts(index_df: DataFrame) -> DataFrame:
    """Convert per-file token offsets to global offsets. There is one file per shuffle partition."""
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    partition_offsets_df = (
        index_df.groupBy("part")
        .agg(F.sum("n_tokens").alias("total"))
        .select(
            "part",
            F.coalesce(F.sum("total").over(preceding_window), F.lit(0)).alias("before"),
        )
    )
    return (
        index_df.join(F.broadcast(partition_offsets_df), "part")
        .withColumn("start", F.col("start") + F.col("before"))
        .drop("part", "before")
    )


def _read_frames(
    folder: Folder,
    dictionary: bytes,
    id_type: str,
    as_bytes: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Fetch each contiguous range of frames in one read and decompress the frames individually."""
    filesystem, base_path = folder
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    for batch in batches:
        files = batch["file"].to_numpy(zero_copy_only=False)
        byte_offsets = batch["offset"].to_numpy()
        lengths = batch["length"].to_numpy()
        skipped_bytes = byte_offsets - lengths_to_offsets(lengths)[:-1]
        for row_slice in runs(
            files, skipped_bytes, np.cumsum(batch["n_tokens"]) // CHUNK_BYTES
        ):
            bounds = lengths_to_offsets(lengths[row_slice])
            with filesystem.open_input_file(
                f"{base_path}/{files[row_slice.start]}"
            ) as file:
                compressed = file.read_at(bounds[-1], byte_offsets[row_slice.start])
            arrays = [
                np.frombuffer(decompressor.decompress(compressed[start:end]), id_type)
                for start, end in pairwise(bounds)
            ]
            ids = np.concatenate(arrays).astype("<u4").view(np.int32)
            to_rows = binary_rows if as_bytes else list_rows
            yield {
                "doc_id": batch["doc_id"][row_slice],
                "start": batch["start"][row_slice],
                "ids": to_rows(
                    ids, lengths_to_offsets(np.array([len(array) for array in arrays]))
                ),
            }
