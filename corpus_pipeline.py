"""Convert raw documents to token ids: filter, deduplicate, decontaminate and tokenize.

Each stage consumes the full output of the previous one. All stages except the last preserve their
input columns, regardless of name. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm.cotraining import drop_low_quality
from smeltery.llm.decontamination import drop_contaminated
from smeltery.llm.inputs import (
    SENTENCEPIECE_MODEL_FILE,
    read_corpus_table,
    get_tokenizer_path,
)
from smeltery.llm.lines import drop_repeated_lines
from smeltery.llm.near_duplicates import drop_near_duplicates
from smeltery.llm.pieces import round_trip
from smeltery.runtime.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or empty texts and those the co-trained classifier rates low-quality or toxic."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of near-duplicate lines, drop emptied documents, and recompute `n_chars`."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate cluster, and deduplicate repeated rows."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that copy or paraphrase a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, token `ids` and decoded `text`.

    Every sequence ends with the EOS id. A null or empty text produces only that id.
    """
    return round_trip(docs, get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)).selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids", "decoded AS text"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_per_group),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
