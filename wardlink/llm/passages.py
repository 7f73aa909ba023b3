"""Remove boilerplate passages shared by many otherwise distinct texts, such as a site's disclaimer.

Document frequencies are computed for a hash-based sample of word n-grams. Each passage is then recovered in full by
intersecting the n-grams of two texts that contain the same frequent n-gram.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.llm.arrays import (
    Spans,
    TextBlock,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    iter_text_blocks,
    hash_windows,
)
from wardlink.llm.frames import map_batches, store
from wardlink.llm.sieve import BitmapFilter, prefiltered_join
from wardlink.llm.text_stats import block_counts
from wardlink.operators.skew import spread_join

NGRAM_WORDS = 16
# Sample one in this many n-grams. A 50-word passage contains a sampled n-gram with 99% probability.
_SAMPLING_INTERVAL = 8
# Every n-gram in the corpus is checked against the bitmap filter, so its false positive rate must be low.
_BITS_PER_NGRAM = 1 << 14
_STRIPPED_TEXT_SCHEMA = (
    "row long, lang string, text binary, n_bytes long, n_spelled_words long"
)


def strip_common_passages(
    texts: DataFrame, distinct_texts: DataFrame, thresholds: DataFrame, min_words: int
) -> DataFrame:
    """Strip common passages from `texts` (`row`, `lang`, `text`), returning only modified rows with updated sizes.

    A passage is common if its document frequency in `distinct_texts` reaches the `least` value in `thresholds` for
    its `language` (a hash of `lang`). Texts left with fewer than `min_words` words are omitted from the result.
    """
    keyed_texts = distinct_texts.select(
        "row", F.xxhash64("lang").alias("language"), "text"
    )
    doc_freqs = _extract_ngrams(keyed_texts, _SAMPLING_INTERVAL).groupBy(
        "language", "run"
    )
    doc_freqs = doc_freqs.agg(
        F.count("*").alias("holders"),
        F.array(F.min("row"), F.max("row")).alias("examples"),
    )
    common_ngrams = spread_join(
        store(doc_freqs.filter("holders > 1")),
        thresholds,
        ["language"],
        where="holders >= least",
    )
    examples = store(
        common_ngrams.select(F.explode("examples").alias("row")).distinct()
    )
    if examples.isEmpty():
        return texts.sparkSession.createDataFrame([], _STRIPPED_TEXT_SCHEMA)
    example_ngrams = _extract_ngrams(
        prefiltered_join(
            texts.selectExpr("row", "0L AS language", "text"), examples, "left_semi"
        ),
        1,
    )
    ngram_filter = BitmapFilter(
        store(example_ngrams.groupBy("run").count().filter("count > 1").select("run")),
        _BITS_PER_NGRAM,
    )
    return map_batches(
        texts,
        partial(_strip_passages_in_batch, sieve=ngram_filter),
        _STRIPPED_TEXT_SCHEMA,
    ).filter(f"n_spelled_words >= {min_words}")


def _extract_ngrams(texts: DataFrame, sampling_interval: int) -> DataFrame:
    def extract_batch_ngrams(batch: pa.RecordBatch) -> Iterator[list]:
        for rows, block in iter_text_blocks(batch["text"]):
            _, text_ids, hashes = _hash_ngrams(block, block.words())
            is_sampled = hashes % sampling_interval == 0
            ngrams = pa.table({"text": text_ids[is_sampled], "run": hashes[is_sampled]})
            ngrams = ngrams.group_by(ngrams.column_names, use_threads=False).aggregate(
                []
            )
            for chunk in ngrams.to_batches():
                yield [
                    *(
                        batch[name][rows].take(chunk["text"])
                        for name in ("row", "language")
                    ),
                    chunk["run"],
                ]

    return map_batches(texts, extract_batch_ngrams, "row long, language long, run long")


def _hash_ngrams(
    block: TextBlock, words: Spans
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first word index, text index and hash of each n-gram that does not cross a text boundary."""
    counts = np.maximum(words.counts - NGRAM_WORDS + 1, 0)
    first_words = concat_ranges(counts_to_offsets(words.counts)[:-1], counts)
    return (
        first_words,
        counts_to_group_ids(counts),
        hash_windows(block.hashes(words), NGRAM_WORDS)[first_words].view(np.int64),
    )


def _strip_passages_in_batch(
    batch: pa.RecordBatch, sieve: BitmapFilter
) -> Iterator[list]:
    """Remove n-grams that match the filter, requiring two consecutive matches to ignore isolated false positives."""
    for rows, block in iter_text_blocks(batch["text"]):
        words = block.words()
        first_words, text_ids, hashes = _hash_ngrams(block, words)
        hits = np.flatnonzero(sieve.passes(hashes))
        hits = hits[:-1][np.diff(first_words[hits]) == 1]
        if not len(hits):
            continue
        coverage_deltas = np.zeros(len(block.data) + 2, np.int32)
        last_words = first_words[hits] + NGRAM_WORDS
        coverage_deltas[words.starts[first_words[hits]]] += 1
        coverage_deltas[
            np.minimum(
                words.starts[last_words] + words.lengths[last_words] + 1,
                block.bounds[text_ids[hits] + 1],
            )
        ] -= 1
        keep_mask, data, modified_ids = (
            np.cumsum(coverage_deltas) == 0,
            np.frombuffer(block.data, np.uint8),
            np.unique(text_ids[hits]),
        )
        spans = map(slice, block.bounds[modified_ids], block.bounds[modified_ids + 1])
        stripped_texts = [
            data[span][keep_mask[span]].tobytes().rstrip() for span in spans
        ]
        sizes = np.array(list(map(len, stripped_texts)))
        word_counts = block_counts(
            TextBlock(b"".join(stripped_texts), counts_to_offsets(sizes))
        )["n_spelled_words"]
        yield [
            *(batch[name][rows].take(modified_ids) for name in ("row", "lang")),
            stripped_texts,
            sizes,
            word_counts,
        ]
