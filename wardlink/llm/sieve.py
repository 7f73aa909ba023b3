"""Bitmap prefiltering for joins, to avoid shuffling large rows that cannot match."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlink.operators.skew import fits_broadcast
from wardlink.sources.scratch import materialize

# Maximum bitmap size (32 MB). Once it is reached, adding hashes only raises the false positive rate.
MAX_BITS = 1 << 28


class BitmapFilter:
    """A broadcast single-hash Bloom filter over a materialized column of 64-bit hashes.

    It has no false negatives and few false positives.
    """

    def __init__(self, hashes: DataFrame, bits_per_hash: int):
        hashes = hashes.toDF("hash")
        self._mask = (
            min(64 << (hashes.count() * bits_per_hash // 64).bit_length(), MAX_BITS) - 1
        )
        cells = hashes.groupBy(F.expr(f"(hash & {self._mask}) >> 6 AS cell"))
        cells = cells.agg(
            F.expr("bit_or(shiftleft(1L, int(hash & 63))) AS bits")
        ).toArrow()
        bitmap = np.zeros((self._mask + 1) >> 6, np.int64)
        bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
        self._bitmap = hashes.sparkSession.sparkContext.broadcast(bitmap)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the hashes that the filter might contain."""
        return (
            self._bitmap.value[(hashes & self._mask) >> 6] >> (hashes & 63)
        ) & 1 == 1


def prefiltered_join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Run a 'left_semi' or 'left_anti' join against a materialized key column, shuffling few unmatched rows."""
    (join_key,) = keys.columns
    if fits_broadcast(keys):
        return rows.join(keys, join_key, how)
    might_match = _build_prefilter_condition(keys)
    joined = rows.filter(might_match).join(keys, join_key, how)
    return (
        joined if how == "left_semi" else joined.unionByName(rows.filter(~might_match))
    )


def sieved_difference(
    rows: DataFrame, unwanted: DataFrame, all_keys: DataFrame
) -> DataFrame:
    """Run a 'left_anti' `prefiltered_join` that also avoids shuffling the excluded rows.

    `all_keys` must hold the keys of all rows. It is used to identify the filter's few false positives, whose rows
    are then recovered with a second prefiltered join.
    """
    (join_key,) = unwanted.columns
    if fits_broadcast(unwanted):
        return rows.join(unwanted, join_key, "left_anti")
    might_match = _build_prefilter_condition(unwanted)
    false_positives = materialize(
        all_keys.filter(might_match).join(unwanted, join_key, "left_anti")
    )
    return rows.filter(~might_match).unionByName(
        prefiltered_join(rows, false_positives, "left_semi")
    )


def sieved_intersection(
    rows: DataFrame, wanted: DataFrame, all_keys: DataFrame
) -> DataFrame:
    """Run a 'left_semi' `prefiltered_join` that also avoids shuffling most matching rows.

    `all_keys` must hold the keys of all rows. Only rows that also pass a second filter, built from the first
    filter's false positives, are shuffled.
    """
    (join_key,) = wanted.columns
    if fits_broadcast(wanted):
        return rows.join(wanted, join_key, "left_semi")
    might_match = _build_prefilter_condition(wanted)
    needs_verification = _build_prefilter_condition(
        materialize(all_keys.filter(might_match).join(wanted, join_key, "left_anti"))
    )
    verified = rows.filter(might_match & needs_verification).join(
        wanted, join_key, "left_semi"
    )
    return rows.filter(might_match & ~needs_verification).unionByName(verified)


def _build_prefilter_condition(keys: DataFrame) -> Column:
    bitmap_filter = BitmapFilter(
        keys.select(F.xxhash64(*keys.columns)), bits_per_hash=64
    )

    @F.arrow_udf("boolean")
    def might_contain(hashes: pa.Array) -> pa.Array:
        return pa.array(bitmap_filter.passes(hashes.to_numpy()))

    return might_contain(F.xxhash64(*keys.columns))
