"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.runtime.literals import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "row",
    "kept",
    "lines",
    "node",
    "group",
    "block",
    "key",
    "copy",
    "_slice",
    "a.b",
)

type Document = tuple[int | None, str | None]


def generate_text(seed: int, num_words: int) -> str:
    """Return a line of synthetic words, a few of them frequent and most of them rare."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnprst" for vowel in "aeiouä"]

    def make_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "in"])
        return "".join(rng.choices(syllables, k=rng.randint(1, 3)))

    return " ".join(make_word() for _ in range(num_words))


def make_edge_case_documents() -> list[Document]:
    """Return documents with nulls, blank and very long texts, and a duplicate ID and row."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\n\v\f "),
        (None, generate_text(9004, 60)),
        (None, None),
        (9005, generate_text(9005, 70)),
        (9005, generate_text(9005, 70)),
        (9005, generate_text(9006, 70)),
        (9007, "\n".join(generate_text(seed, 1000) for seed in range(9100, 9160))),
        (9008, "x" * 200_000),
        (-9009, "Éé 😀 日本語 no-break\x00nul — “quoted” İ ß"),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a multi-partition DataFrame of documents with null metadata and conflicting columns."""
    metadata_types = {"lang": "string", "source": "string", "n_chars": "bigint"}
    return (
        create_literal_df(spark, rows, "doc_id bigint, text string")
        .repartition(3, "doc_id")
        .select(
            "*",
            *(
                F.lit(None).cast(data_type).alias(name)
                for name, data_type in metadata_types.items()
            ),
            *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES),
        )
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_pairs_within_groups(members_df: DataFrame) -> set[tuple[int, int]]:
    """Return the ascending pairs of `node` values that share a `group`."""
    rows = sorted(members_df.select("group", "node").collect())
    groups = (
        [row.node for row in group_rows]
        for _, group_rows in groupby(rows, lambda row: row.group)
    )
    return {pair for nodes in groups for pair in combinations(nodes, 2)}


def find_connected_components[T: Hashable](
    items: Sequence[T], has_edge: Callable[[T, T], bool]
) -> dict[T, T]:
    """Map each item to the first item in its connected component by comparing all pairs."""
    roots = {item: item for item in items}
    for first, second in combinations(items, 2):
        if roots[first] != roots[second] and has_edge(first, second):
            new_root, old_root = sorted([roots[first], roots[second]], key=items.index)
            roots = {
                item: new_root if root == old_root else root
                for item, root in roots.items()
            }
    return roots
