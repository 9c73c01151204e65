"""A Bloom filter for pre-filtering rows by key without a shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.runtime.scratch import materialize

# A key sets one bit in each word of one block. The blocks total 8 MB.
_BLOCK_BITS, _WORDS = 18, 4
_BLOCK_INDEX_EXPR = f"_hash & {(1 << _BLOCK_BITS) - 1}"
_BIT_MASK_EXPRS = {
    f"_word_{n}": f"shiftleft(1L, int(shiftright(_hash, {_BLOCK_BITS + 6 * n}) & 63))"
    for n in range(_WORDS)
}


@dataclass(frozen=True)
class KeySieve:
    """A bounded-size Bloom filter to apply before an exact join or ranking.

    `catches` returns every row with a matching key, null included, plus false positives; `passes`
    returns the rest. The false positive rate is within 5% up to ten million keys and rises beyond.
    Rows with the same key get the same result. Key column types must match wherever it is used.
    """

    keys: Sequence[str]
    blocks: DataFrame

    @classmethod
    def of(cls, wanted: DataFrame) -> "KeySieve":
        """Build a filter from `wanted`, using all of its columns as the key."""
        return cls._of_hashes(wanted.columns, _hashed(wanted, wanted.columns))

    @classmethod
    def of_repeated(cls, rows: DataFrame, keys: Sequence[str]) -> "KeySieve":
        """Build a filter of the duplicate keys in `rows`. Only key hashes are shuffled."""
        return cls._of_hashes(
            keys, _hashed(rows, keys).groupBy("_hash").count().filter("count > 1")
        )

    @classmethod
    def _of_hashes(cls, keys: Sequence[str], hashes: DataFrame) -> "KeySieve":
        word_exprs = [
            F.expr(f"bit_or({mask}) AS {word}")
            for word, mask in _BIT_MASK_EXPRS.items()
        ]
        return cls(
            keys,
            hashes.groupBy(F.expr(_BLOCK_INDEX_EXPR).alias("_block")).agg(*word_exprs),
        )

    def stored(self) -> "KeySieve":
        """Materialize the filter so that several jobs can reuse it without recomputation."""
        return replace(self, blocks=materialize(self.blocks))

    def catches(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._marked(rows).filter("_caught").drop("_caught")

    def passes(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._marked(rows).filter("NOT _caught").drop("_caught")

    def _marked(self, rows: DataFrame) -> DataFrame:
        all_bits_set = " AND ".join(
            f"({word} & {mask}) != 0" for word, mask in _BIT_MASK_EXPRS.items()
        )
        return (
            _hashed(rows, self.keys)
            .join(
                F.broadcast(self.blocks),
                F.expr(f"({_BLOCK_INDEX_EXPR}) = _block"),
                "left",
            )
            .withColumn("_caught", F.expr(f"coalesce({all_bits_set}, false)"))
            .drop("_hash", "_block", *_BIT_MASK_EXPRS)
        )


def _hashed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.withColumn("_hash", F.xxhash64(*keys))
