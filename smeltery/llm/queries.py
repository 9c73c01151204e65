"""Queries that apply each corpus operator to the `documents` table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm.backoff import score_documents
from smeltery.llm.cotraining import score_quality
from smeltery.llm.credentials import find_secrets
from smeltery.llm.decontamination import flag_contaminated
from smeltery.llm.inputs import (
    SENTENCEPIECE_MODEL_FILE,
    WORD_TOKENIZER_FILE,
    read_corpus_table,
    get_tokenizer_path,
)
from smeltery.llm.lines import dedup_lines
from smeltery.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from smeltery.llm.pieces import round_trip
from smeltery.llm.repetition import apply_repetition_rules
from smeltery.llm.sharding import assign_shards, shard_for_key
from smeltery.llm.token_archive import write_token_archive
from smeltery.runtime.scratch import new_scratch_path

SHARD_WEIGHTS = (1.0,) * 16
END_ID = 2


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics for each document and flag whether to keep it."""
    metrics_df = apply_repetition_rules(read_corpus_table(spark, data_dir))
    passage_cols = ["n_covered_words", "longest_repeat", "repeat_spans"]
    return metrics_df.select(*metrics_df.drop(*passage_cols).columns, *passage_cols)


def rendezvous_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards and report its shard after adding a 17th."""
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    records_df = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (F.length(content).cast("bigint") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    scaled_out_shard = shard_for_key(F.col("doc_id"), (*SHARD_WEIGHTS, 1.0))
    return assign_shards(records_df, SHARD_WEIGHTS).withColumn(
        "grown_shard", scaled_out_shard
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, and return digests of the token ids and the decoded text."""
    return round_trip(
        read_corpus_table(spark, data_dir), get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, exactly or within an edit distance of three."""
    return dedup_lines(read_corpus_table(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose sets of four-word shingles overlap by 80% or more."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document using leave-one-out trigram counts."""
    return score_documents(read_corpus_table(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document copies or paraphrases."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(read_corpus_table(spark, data_dir), benchmark_df)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's strong secret matches and list them with nearby weak matches."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        return F.concat_ws(",", entries)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda s: s.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(format_spans(F.filter("spans", lambda s: ~s.weak)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to an archive, read them back, and return their checksums."""
    archive = write_token_archive(
        read_corpus_table(spark, data_dir),
        new_scratch_path(spark, "tokens"),
        get_tokenizer_path(WORD_TOKENIZER_FILE),
        END_ID,
    )
    return archive.read(as_bytes=True).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and toxicity, and flag whether to keep it."""
    labels_df = read_corpus_table(spark, data_dir, "labels")
    return score_quality(read_corpus_table(spark, data_dir), labels_df)
