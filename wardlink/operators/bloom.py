"""Prefilters that avoid shuffling large rows with no match on the other side of a join."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.operators.skew import fits_broadcast
from wardlink.sources.scratch import materialize

# Maximum size of the broadcast filter. At this limit, extra keys only raise the false positive rate.
MAX_BYTES_SETTING = "spark.wardlink.bloomFilterBytes"
DEFAULT_MAX_BYTES = 128 << 20

# Five bits per key and at most three keys per 64-bit word give a false positive rate of about 1 in 500.
_KEYS_PER_WORD = 3
_BITS_PER_KEY = 5
_PAGE_WORDS = 64


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter, materialized as a table of `pages` of 64-bit words.

    All bits for a key lie in one word, so building is one aggregation and probing is one broadcast lookup, both using
    only built-in functions.
    """

    keys: Sequence[str]
    words: int
    pages: DataFrame

    @classmethod
    def of(cls, keys_df: DataFrame) -> BloomFilter:
        """Build a filter from a materialized DataFrame, using all its columns as the key."""
        max_words = (
            int(
                keys_df.sparkSession.conf.get(MAX_BYTES_SETTING, str(DEFAULT_MAX_BYTES))
            )
            // 8
        )
        num_words = max(min(keys_df.count() // _KEYS_PER_WORD, max_words), _PAGE_WORDS)
        word_idx, mask = _word_and_mask(keys_df.columns, num_words)
        dense_page = f"transform(sequence(0, {_PAGE_WORDS - 1}), place -> coalesce(try_element_at(filled, place), 0))"
        pages = (
            keys_df.groupBy(F.expr(f"{word_idx} AS word"))
            .agg(F.expr(f"bit_or({mask}) AS bits"))
            .groupBy(F.expr(f"word DIV {_PAGE_WORDS} AS _page"))
            .agg(
                F.expr(
                    f"map_from_entries(collect_list(struct(int(word % {_PAGE_WORDS}), bits))) AS filled"
                )
            )
            .selectExpr("_page", f"{dense_page} AS _words")
        )
        return cls(keys_df.columns, num_words, materialize(pages))

    def sift(self, df: DataFrame) -> DataFrame:
        """Keep rows whose non-null keys are in the filter, plus a few false positives, without a shuffle.

        The key columns must have the same types as those used to build the filter.
        """
        return self._probe(df, "left_semi")

    def sift_out(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that `sift` drops, all definite non-matches, without a shuffle."""
        return self._probe(df, "left_anti")

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        word_idx, mask = _word_and_mask(self.keys, self.words)
        keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in self.keys)
        all_bits_set = f"_page = {word_idx} DIV {_PAGE_WORDS} AND ({mask} & ~_words[int({word_idx} % {_PAGE_WORDS})]) = 0"
        return df.join(
            F.broadcast(self.pages), F.expr(f"{keys_not_null} AND {all_bits_set}"), how
        )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows that match `keys_df` on all its columns, without shuffling `df`. A few false positives may remain.

    Uses an exact semi join if the keys fit within the session's broadcast threshold, and a `BloomFilter` otherwise.
    """
    # Materialize to get the actual size: if an estimate is too low, Spark drops the broadcast and shuffles all rows.
    keys_df = materialize(keys_df.dropna().distinct())
    if fits_broadcast(keys_df):
        return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi").select(
            *df.columns
        )
    return BloomFilter.of(keys_df).sift(df)


def _word_and_mask(key_cols: Sequence[str], num_words: int) -> tuple[str, str]:
    """Return SQL for a key's word index and bit mask. The low 30 hash bits set the mask and the rest select the word."""
    hash_expr = f"xxhash64({', '.join(key_cols)})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    return (
        f"(shiftrightunsigned({hash_expr}, {6 * _BITS_PER_KEY}) % {num_words})",
        f"({' | '.join(bit_exprs)})",
    )
