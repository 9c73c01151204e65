"""Input tables and tokenizer files for the built-in corpus queries."""

import os

from pyspark.sql import DataFrame, SparkSession

from smeltery.sources.datasets import dataset_path

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels` or `benchmark` Parquet table from `data_dir`."""
    return spark.read.parquet(dataset_path(data_dir, table_name))


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)
