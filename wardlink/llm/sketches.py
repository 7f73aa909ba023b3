"""Exact and near-duplicate detection with small MinHash signatures (Broder, 1997), so statistics count a text once.

Identical texts always have identical signatures. For other texts, similarity is an estimate that is good enough for
weighting rows. To remove rows, use the exact similarity join in `jaccard`.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlink.llm.arrays import (
    TextBlock,
    to_list_array,
    counts_to_offsets,
    mix,
    concat_ranges,
    iter_text_blocks,
    hash_windows,
)
from wardlink.llm.frames import store
from wardlink.operators.skew import spread_join

_SHINGLE_WORDS = 3
_NUM_HASHES = 60
# LSH band size. Texts become candidates for comparison if their signatures match on an entire band.
_HASHES_PER_BAND = 3
_HASH_MULTIPLIERS = (
    mix(np.arange(1, _NUM_HASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


def minhash_signature(text: Column) -> Column:
    """Compute the MinHash signature of a text's three-word shingles. Null text is treated as empty."""

    @F.arrow_udf("array<int>")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        minhashes = np.concatenate(
            [_compute_minhashes(block) for _, block in iter_text_blocks(texts)]
        )
        return to_list_array(
            minhashes.view(np.int32).ravel(), np.full(len(minhashes), _NUM_HASHES)
        )

    return compute_signatures(text)


def find_near_duplicate_rows(signatures: DataFrame) -> DataFrame:
    """Return each `row` that shares at least half of its signature with an earlier row.

    `signatures` must be materialized and have the columns `row`, `kind` and `sketch`. Rows are compared within their
    `kind`, and only against the first row in each LSH bucket, which avoids all-pairs comparison of duplicates. Rows
    are ordered by signature hash, so IDs do not determine which text comes first.
    """
    ranked = signatures.selectExpr(
        "kind", "sketch", "struct(xxhash64(kind, sketch) AS whole, row) AS rank"
    )
    band_exprs = (
        f"xxhash64(kind, slice(sketch, {offset + 1}, {_HASHES_PER_BAND}))"
        for offset in range(0, _NUM_HASHES, _HASHES_PER_BAND)
    )
    band_entries = ranked.selectExpr(
        "rank", f"explode(array(rank.whole, {', '.join(band_exprs)})) AS part"
    )
    representatives = band_entries.groupBy("part").agg(
        F.min("rank")["row"].alias("first"), F.count("*").alias("holders")
    )
    representatives = store(representatives.filter("holders > 1").drop("holders"))
    candidate_pairs = spread_join(
        band_entries.select("rank.row", "part"),
        representatives,
        ["part"],
        where="row != first",
    )
    candidate_pairs = store(candidate_pairs.select("row", "first").distinct())
    first_signatures = signatures.selectExpr("row AS first", "sketch AS first_sketch")
    signature_pairs = spread_join(
        candidate_pairs.join(signatures, "row"),
        first_signatures,
        ["first"],
        like=candidate_pairs,
    )
    return (
        signature_pairs.filter(
            f"2 * size(array_except(sketch, first_sketch)) <= {_NUM_HASHES}"
        )
        .select("row")
        .distinct()
    )


def _compute_minhashes(block: TextBlock) -> np.ndarray:
    """Return one row of MinHash values per text. Texts with too few words are padded to a single shingle."""
    words = block.words()
    word_offsets = counts_to_offsets(words.counts + _SHINGLE_WORDS)
    padded = np.zeros(word_offsets[-1], np.uint64)
    padded[concat_ranges(word_offsets[:-1], words.counts)] = block.hashes(words)
    shingle_counts = np.maximum(words.counts - _SHINGLE_WORDS + 1, 1)
    shingles = (
        hash_windows(padded, _SHINGLE_WORDS)[
            concat_ranges(word_offsets[:-1], shingle_counts)
        ].astype(np.uint32)
        | 1
    )
    starts = counts_to_offsets(shingle_counts)[:-1]
    return np.column_stack(
        [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in _HASH_MULTIPLIERS
        ]
    )
