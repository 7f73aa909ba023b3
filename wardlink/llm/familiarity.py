"""Features measuring how often a text's hashed character and word n-grams occur in the trusted documents.

Trusted texts are split into two folds by text hash, and each text's features use the counts of the opposite fold.
This prevents leakage: a trusted text, or a duplicate of one, scores no higher than any other good text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.llm.arrays import (
    TextBlock,
    counts_to_offsets,
    iter_text_blocks,
    hash_windows,
)
from wardlink.llm.frames import map_partitions

# Byte 4-grams, word unigrams and word bigrams each use a fixed number of hash buckets, regardless of corpus size.
_NUM_NGRAM_FAMILIES = 3
_HASH_BUCKET_BITS = 18
# Level 0 means unseen; each subsequent level is four times as frequent as the previous one.
_NUM_FREQUENCY_LEVELS = 16


def compute_frequency_levels(texts: DataFrame) -> np.ndarray:
    """Count all n-grams in the `text` column and return each bucket's frequency level, by fold and family."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros((2, _NUM_NGRAM_FAMILIES, 1 << _HASH_BUCKET_BITS), np.int64)
        for block in (
            block for batch in batches for _, block in iter_text_blocks(batch["text"])
        ):
            for fold, families in _iter_ngram_buckets(block):
                for family_counts, buckets in zip(counts[fold], families):
                    np.add.at(family_counts, buckets, 1)
        yield [np.flatnonzero(counts), counts[counts > 0]]

    level = F.expr(
        f"least((length(bin(sum(n))) + 1) DIV 2, {_NUM_FREQUENCY_LEVELS - 1}) AS level"
    )
    bucket_levels = (
        map_partitions(texts, count_partition, "cell int, n long")
        .groupBy("cell")
        .agg(level)
        .toArrow()
    )
    levels = np.zeros(_NUM_NGRAM_FAMILIES * 2 << _HASH_BUCKET_BITS, np.uint8)
    levels[bucket_levels["cell"].to_numpy()] = bucket_levels["level"].to_numpy()
    return levels.reshape(2, _NUM_NGRAM_FAMILIES, -1)


def compute_cumulative_level_shares(block: TextBlock, levels: np.ndarray) -> np.ndarray:
    """Return one row per text with the share of its n-grams at or below each frequency level, for each family."""
    counts = [
        [
            np.bincount(family_levels.take(buckets), minlength=_NUM_FREQUENCY_LEVELS)
            for family_levels, buckets in zip(levels[1 - fold], families)
        ]
        for fold, families in _iter_ngram_buckets(block)
    ]
    cumulative_counts = np.cumsum(counts, axis=2)
    return (cumulative_counts / np.maximum(cumulative_counts[:, :, -1:], 1)).reshape(
        block.size, -1
    )


def _iter_ngram_buckets(
    block: TextBlock,
) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
    """Yield each text's fold and the hash buckets of its n-grams in each family."""
    spans = block.words()
    word_hashes = block.hashes(spans)
    byte_ngram_hashes = np.ndarray(
        len(block.data), "<u4", block.data + bytes(4), strides=(1,)
    ) * np.uint32(0x9E3779B1)
    families = (
        byte_ngram_hashes,
        word_hashes,
        hash_windows(np.append(word_hashes, np.uint64(0)), 2),
    )
    byte_ngrams, unigrams, bigrams = (
        hashes.astype(np.uint32) >> (32 - _HASH_BUCKET_BITS) for hashes in families
    )
    for (byte_start, byte_end), (word_start, word_end) in zip(
        pairwise(block.bounds.tolist()),
        pairwise(counts_to_offsets(spans.counts).tolist()),
    ):
        yield zlib.crc32(block.data[byte_start:byte_end]) & 1, (
            byte_ngrams[byte_start:byte_end][:-3],
            unigrams[word_start:word_end],
            bigrams[word_start:word_end][:-1],
        )
