"""Fuzzy matching of strings at edit distance 1, without comparing every pair."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.operators.joins import lookup_join
from smeltery.runtime.scratch import materialize


def _deletion_variant_hashes(text_col: str) -> Column:
    """Hash a string, then each of its single-character deletion variants, in linear time.

    A hash is the sum of one term per (character, position) pair. A deletion shifts all later
    characters left by one, so two prefix sums are enough to compute every variant.
    """

    @F.arrow_udf("array<bigint>")
    def hash_variants(texts: pa.Array) -> pa.Array:
        def compute_prefix_sums(positions: np.ndarray) -> np.ndarray:
            terms = positions.view(np.uint64) << 21 | code_points
            for _ in range(3):
                terms = (terms ^ terms >> 32) * np.uint64(0xD6E8FEB86659FD93)
            return np.cumsum(terms)

        # Prefix each string with a placeholder so that position 0 represents no deletion.
        code_points = np.frombuffer(
            "".join(f" {t}" for t in texts.to_pylist()).encode("utf-32-le"), "<u4"
        )
        lengths = pc.utf8_length(texts).to_numpy().astype(np.int64) + 1
        offsets = np.append(0, np.cumsum(lengths))
        first = np.repeat(offsets[:-1], lengths)
        last = np.repeat(offsets[1:] - 1, lengths)
        deletion_pos = np.arange(len(code_points)) - first
        sums = compute_prefix_sums(deletion_pos)
        shifted_sums = compute_prefix_sums(deletion_pos - 1)
        variants = np.where(
            deletion_pos,
            np.roll(sums, 1) + shifted_sums[last] - shifted_sums,
            sums[last],
        )
        return pa.ListArray.from_arrays(
            offsets, (variants - sums[first]).view(np.int64)
        )

    return hash_variants(text_col)


def find_one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Given one column of distinct strings, return all (`lesser`, `greater`) pairs one edit apart.

    An edit inserts, deletes or substitutes one code point. Each string is hashed along with its
    deletion variants. For a substitution, both strings match after deleting the same position;
    for a deletion, a variant of one matches the other in full. The join therefore matches only
    true pairs, never strings that merely share a long suffix such as an email domain.
    """
    # Carry a digest instead of the string until the pairs are known. Hash collisions only add
    # false positives, which the final Levenshtein check removes.
    texts = texts.toDF("text").dropna().withColumn("digest", F.xxhash64("text"))
    variants = texts.select(
        "digest",
        F.posexplode_outer(_deletion_variant_hashes("text")).alias("cut", "rest"),
    )
    # Strings that share a variant are one edit from the same string, so each window partition is
    # bounded by its length times the alphabet size. Most variants are unique and are dropped here.
    variant_count = F.count("*").over(Window.partitionBy("rest"))
    shared_variants = materialize(
        variants.withColumn("sharers", variant_count).filter("sharers > 1")
    )
    probe_df = shared_variants.filter("cut > 0").selectExpr(
        "digest", "rest", "explode(array(0, cut)) AS cut"
    )
    lookup_df = shared_variants.selectExpr("digest AS other_digest", "rest", "cut")
    return (
        lookup_join(probe_df, lookup_df, ["rest", "cut"])
        .select("digest", "other_digest")
        .distinct()
        .join(texts, "digest")
        .join(texts.toDF("other", "other_digest"), "other_digest")
        .filter("levenshtein(text, other, 1) = 1")
        .selectExpr("least(text, other) AS lesser", "greatest(text, other) AS greater")
        .distinct()
    )
