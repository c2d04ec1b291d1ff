"""A Bloom filter for pre-filtering a large table at scan time, before an exact join.

The filter is a small table, so Spark builds it with one aggregation and probes it with a broadcast
hash join, all in generated code. Bits are stored in pages of a few 64-bit words. All bits for a
key fall in the same word, so a probe takes one lookup and one comparison.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    expr,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import DataType

from spanloom.runtime.scratch import stage
from spanloom.runtime.sizing import MAX_BROADCAST_ROWS

# This number of bits and hashes per key gives a false positive rate of about 0.5%.
BITS_PER_KEY = 16
_NUM_HASHES = 5
_PAGE_WORDS = 16


def _bit_address(keys: Sequence[Column], n_pages: int) -> tuple[Column, Column, Column]:
    """Return a key's page index, word index within the page, and bitmask within the word."""
    key_hash = xxhash64(*keys)

    def slice_hash(index: int) -> Column:
        return shiftrightunsigned(key_hash, 58 - 6 * index).bitwiseAND(63).cast("int")

    one = lit(1).cast("bigint")
    masks = (call_function("shiftleft", one, slice_hash(i)) for i in range(_NUM_HASHES))
    word = slice_hash(_NUM_HASHES) % _PAGE_WORDS
    return (
        pmod(key_hash, lit(n_pages)),
        word,
        reduce(lambda a, b: a.bitwiseOR(b), masks),
    )


@dataclass(frozen=True)
class BloomFilter:
    """A key membership filter with no false negatives and few false positives.

    Uses two bytes per key, capped at `max_pages` rows of 128 bytes (64 MB by default). Beyond that
    cap the false positive rate rises, but there are still no false negatives.
    """

    pages: DataFrame
    n_pages: int
    key_types: Sequence[DataType]

    @classmethod
    def of(
        cls, keys: DataFrame, n_keys: int, max_pages: int = MAX_BROADCAST_ROWS
    ) -> "BloomFilter":
        """Build a filter for about `n_keys` rows, using all columns as a composite key."""
        n_pages = min(n_keys * BITS_PER_KEY // (64 * _PAGE_WORDS) + 1, max_pages)
        page, word, mask = _bit_address(
            [keys[i] for i in range(len(keys.columns))], n_pages
        )
        words_sql = ", ".join(
            f"bit_or(if(word = {i}, bits, 0L))" for i in range(_PAGE_WORDS)
        )
        pages = (
            keys.select(page.alias("page"), word.alias("word"), mask.alias("bits"))
            .groupBy("page")
            .agg(expr(f"array({words_sql}) AS words"))
        )
        return cls(
            stage(pages, "bloom-filter"), n_pages, [f.dataType for f in keys.schema]
        )

    def passing(self, df: DataFrame, *keys: Column | str) -> DataFrame:
        """Return the rows whose `keys` might be in the filter."""
        return self._probe(df, keys, "left_semi")

    def failing(self, df: DataFrame, *keys: Column | str) -> DataFrame:
        """Return the rows whose `keys` are definitely not in the filter."""
        return self._probe(df, keys, "left_anti")

    def _probe(
        self, df: DataFrame, keys: Sequence[Column | str], how: str
    ) -> DataFrame:
        columns = (df[key] if isinstance(key, str) else key for key in keys)
        typed_keys = [
            key.cast(dtype) for key, dtype in zip(columns, self.key_types, strict=True)
        ]
        page, word, mask = _bit_address(typed_keys, self.n_pages)
        pages = self.pages.toDF("bloom_page", "bloom_words")
        all_bits_set = get(pages["bloom_words"], word).bitwiseAND(mask) == mask
        return df.join(
            broadcast(pages), (page == pages["bloom_page"]) & all_bits_set, how
        )
