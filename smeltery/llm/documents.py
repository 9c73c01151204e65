"""Document keys, deterministic sampling and schema-preserving filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import lookup_join

DOC_KEY_SCHEMA = "doc struct<no_id: boolean, doc_id: bigint, text_hash: bigint>"


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def doc_key() -> Column:
    """Build a composite key that handles null and duplicate ids. Keys sort by id, nulls last."""
    id_is_null = F.col("doc_id").isNull().alias("no_id")
    return F.struct(id_is_null, doc_id(), F.xxhash64("text").alias("text_hash")).alias(
        "doc"
    )


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias(column)


def count_text_bytes(df: DataFrame) -> int:
    """Return the total size of `text` in bytes, for splitting a job into fixed-size batches."""
    return df.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def key_by_document(docs: DataFrame) -> DataFrame:
    """Return the `doc` key, with all input columns nested in `row` to avoid name collisions."""
    return docs.select(doc_key(), F.struct("*").alias("row"))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc` key is not in `excluded`."""
    return lookup_join(
        key_by_document(docs), excluded.select("doc"), ["doc"], "anti"
    ).select("row.*")


def lot(*key_cols: Column | str) -> Column:
    """Hash `key_cols` to a deterministic, uniformly distributed value strictly between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(*key_cols), 12) + 0.5) / 2.0**52


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: Column | str) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` rows, independent of partitioning.

    A prefilter passes only about twice that many rows to the final sort, regardless of input size.
    """
    fraction = (2 * max_rows + 20) / max(df.count(), 1)
    return df.filter(lot(*key_cols) < fraction).orderBy(lot(*key_cols)).limit(max_rows)
