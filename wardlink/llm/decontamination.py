"""Detect test set contamination in training text, including partially edited or paraphrased items.

1. Count words across the corpus. An item's n-gram is a *seed* if those counts make it unlikely to occur by
   chance. The n-gram's own frequency is not used, because a heavily leaked item would then lose its seeds.
2. Split documents into passages. A bounded-size bitmap filter of the seeds discards almost all passages before
   the shuffle; the rest are joined to the items by seed, once per *span* of seeds shared by the same items.
3. Align each passage with one representative item per span using Smith-Waterman. The span's other items are
   aligned only if the score so far could reach their leak threshold. A phrase common to many documents and many
   items therefore costs one alignment per document, and no item is skipped because many others resemble it.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlink.llm.alignment import MATCH, compute_local_alignments
from wardlink.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    build_byte_lookup,
    find_equal_runs,
    flatten_list_array,
    counts_to_group_ids,
    concat_ranges,
    iter_group_slices,
    iter_text_blocks,
    hash_windows,
)
from wardlink.llm.frames import (
    KeyedRows,
    map_batches,
    map_partitions,
    store,
    materialize_result,
)
from wardlink.llm.sieve import BitmapFilter
from wardlink.operators.skew import spread_join, repartition_small_input
from wardlink.operators.tiles import tiled_join

logger = logging.getLogger(__name__)

# Word counts are collected and broadcast in this many hash buckets, regardless of vocabulary size.
_WORD_HASH_BUCKETS = 1 << 18
# Every n-gram in the corpus is tested against the bitmap filter, so its false positive rate must be very low.
_BITS_PER_SEED = 1 << 13

_BEST_MATCH_COLUMNS = ("item_id", "similarity", "leak_start", "leak_end", "is_shared")
_CANDIDATE_PAIR_KEYS = ["row", "passage", "item"]
# The combined score of several spans is bounded by the sum of their scores and by the word range they cover.
_UPPER_BOUND_EXPR = "least(sum(aligned), max(leak_end) - min(leak_start)) AS bound"

_PASSAGE_WORDS = 256
_MAX_WORDS_PER_BATCH = 1 << 20

_LETTERS = build_byte_lookup(
    [*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]
)
# Latin-1, general and CJK punctuation and spaces.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF1F}]"
# Matches one character of a script that is written without spaces.
_UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for seed selection and leak detection.

    Alignments are scored in words: +1 for a match and -0.5 for a substitution, insertion or deletion. An alignment
    is a leak if its score reaches `min_words` and either `min_share` of the item's length or `sure_words`.
    An item shorter than `min_words` or `seed_words` requires an exact word sequence match. It must also be as
    unlikely as a seed, with at most `max_chance_copies` occurrences expected by chance in the whole corpus.

    A seed has a probability of at most `max_seed_chance`; an item with no such n-gram uses its least likely ones.
    The thresholds do not depend on how many items share the words.
    """

    seed_words: int = 3
    max_seed_chance: float = 1e-8
    min_words: int = 8
    sure_words: int = 13
    min_share: float = 0.4
    max_chance_copies: float = 0.01

    @property
    def short_below(self) -> int:
        """The word count below which an item must match in full."""
        return max(self.min_words, self.seed_words)

    def words_needed(self, size: Column) -> Column:
        """Return the minimum alignment score that counts as a leak for an item of `size` words."""
        threshold = F.greatest(
            F.lit(self.min_words),
            F.least(F.lit(self.sure_words), self.min_share * size),
        )
        return F.when(size < self.short_below, size).otherwise(threshold)


def mark_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Flag each document whose `text` contains the `text` of any of the `items` (`item_id`, `text`).

    Words are case-insensitive runs of letters and digits; in scripts without spaces, such as Chinese or Thai, each
    character is a word. Adds or overwrites `contaminated`, `n_items` and the best match columns (null if no match):
    `item_id`, `similarity` (0 to 1), the word offsets `leak_start` and `leak_end` (exclusive), and `is_shared`,
    which is true if other items share the match, as with a template. Ties are broken by the smallest item id.
    Items too short and common to indicate a leak are skipped, and their count is logged as a warning.

    Null and blank texts match nothing. A very long text is read in one task, and only its passages are shuffled.
    Every row of either input is treated as distinct, regardless of its id. If `items` is empty, no document is
    contaminated; if `docs` is empty, so is the result.
    """
    rows = KeyedRows.of(docs, "doc_id")

    def build_result_columns(leak: Column) -> dict[str, Column]:
        best_match = {name: leak[name] for name in _BEST_MATCH_COLUMNS}
        return {
            "contaminated": leak.isNotNull(),
            "n_items": F.coalesce(leak["n_items"], F.lit(0)),
            **best_match,
        }

    return rows.attach(
        materialize_result(docs.sparkSession, partial(_find_leaks, rows, items, rules)),
        build_result_columns,
    )


def drop_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the documents that `mark_leaks` would flag and return the rest unchanged."""
    rows = KeyedRows.of(docs, "doc_id")
    return rows.without(partial(_find_leaks, rows, items, rules))


def _find_leaks(rows: KeyedRows, items: DataFrame, rules: LeakRules) -> DataFrame:
    """Return each contaminated `row` with its number of leaked items and its best match."""
    text = F.make_valid_utf8(F.col("text").cast("string"))
    texts = rows.select(text=text)
    word_counts = items.sparkSession.sparkContext.broadcast(_count_hashed_words(texts))
    items = _deduplicate_items(
        KeyedRows.of(items, "item_id").select(text=text, item_id=F.col("item_id")),
        word_counts,
        rules,
    )

    select_seeds = partial(_select_seeds, word_counts=word_counts, rules=rules)
    schema = "seed long, item long, item_place long, seeded_words long"
    seeds, span_items = _group_seeds_into_spans(
        store(map_batches(items.select("item", "item_words"), select_seeds, schema)),
        items,
    )
    size = F.size("item_words")
    max_item_words, widths = items.select(
        F.max(size), F.collect_set(F.least(size, F.lit(rules.seed_words)))
    ).first()
    # Insertions can lengthen a leaked copy; one more than twice as long as its item is only partially aligned.
    reach = 2 * (max_item_words or 0)
    widths = widths or [rules.seed_words]
    extract_passages = partial(
        _extract_candidate_passages,
        sieve=BitmapFilter(seeds.select("seed"), _BITS_PER_SEED),
        widths=widths,
        reach=reach,
    )
    schema = "row long, passage long, first long, words array<long>, seeds array<long>, places array<long>"
    passages = store(map_batches(texts, extract_passages, schema))

    hits = passages.selectExpr(
        "row", "passage", "inline(arrays_zip(seeds, places)) AS (seed, place)"
    )
    start_bounds = F.expr("min(place - anchor) AS low"), F.expr(
        "max(place - anchor) AS high"
    )
    seed_matches = store(
        spread_join(hits, seeds, ["seed"])
        .groupBy(*_CANDIDATE_PAIR_KEYS, "stretch", "is_shared", "least_bar")
        .agg(*start_bounds)
    )
    alignments = _aligned(seed_matches, passages, items)
    shared_matches = seed_matches.filter("is_shared").join(
        alignments.drop("is_shared"), _CANDIDATE_PAIR_KEYS
    )
    matches_with_bounds = shared_matches.join(
        shared_matches.groupBy("row").agg(F.expr(_UPPER_BOUND_EXPR)), "row"
    )
    candidate_spans = store(
        matches_with_bounds.filter("bound >= least_bar").drop("item")
    )
    if not candidate_spans.isEmpty():
        expanded_pairs = _expand_candidate_items(candidate_spans, span_items)
        # Realign pairs found in both passes, this time around all of their seeds.
        repeated_pairs = seed_matches.select(*expanded_pairs.columns).join(
            expanded_pairs, _CANDIDATE_PAIR_KEYS, "left_semi"
        )
        alignments = alignments.union(
            _aligned(expanded_pairs.unionByName(repeated_pairs), passages, items)
        )

    best_match = F.expr(
        f"min(struct(-similarity, item_id IS NULL, {', '.join(_BEST_MATCH_COLUMNS)})) AS closest"
    )
    return (
        spread_join(
            alignments.filter("is_leak"),
            items.select("item", "item_id", "copies"),
            ["item"],
        )
        .groupBy("row", "item", "copies")
        .agg(best_match)
        .groupBy("row")
        .agg(F.sum("copies").alias("n_items"), F.min("closest").alias("closest"))
        .select("row", "n_items", *(f"closest.{name}" for name in _BEST_MATCH_COLUMNS))
    )


def _deduplicate_items(
    items: DataFrame, word_counts: Broadcast, rules: LeakRules
) -> DataFrame:
    """Return one `item` per distinct `item_words`, with its `copies`, smallest `item_id` and `needed` score."""
    tokenize = partial(_tokenize_items, word_counts=word_counts, rules=rules)
    tokenized = map_batches(
        items.drop("item_id"), tokenize, "row long, item_words array<long>"
    )
    unique_items = store(
        tokenized.join(items.drop("text"), "row")
        .groupBy("item_words")
        .agg(
            F.min("row").alias("item"),
            F.min("item_id").alias("item_id"),
            F.count("*").alias("copies"),
        )
        .withColumn("needed", rules.words_needed(F.size("item_words")))
    )
    if num_skipped := items.count() - (
        unique_items.select(F.sum("copies")).first()[0] or 0
    ):
        logger.warning(
            "%d item(s) are blank, or too short and commonplace to be looked for.",
            num_skipped,
        )
    return unique_items


def _count_hashed_words(texts: DataFrame) -> np.ndarray:
    """Count the corpus's words by hash bucket. Collisions can only overestimate a word's frequency."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros(_WORD_HASH_BUCKETS, np.int64)
        for batch in batches:
            for _, words, _ in _iter_word_hashes(batch["text"]):
                np.add.at(counts, words % _WORD_HASH_BUCKETS, 1)
        yield [np.flatnonzero(counts), counts[counts > 0]]

    # Without `store`, the texts would reach the workers at the session's Arrow batch size, 64 MB by default.
    bucket_counts = store(
        map_partitions(texts, count_partition, "cell int, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
    ).toArrow()
    counts = np.zeros(_WORD_HASH_BUCKETS, np.int64)
    counts[bucket_counts["cell"].to_numpy()] = bucket_counts["n"].to_numpy()
    return counts


def _group_seeds_into_spans(
    seeds: DataFrame, items: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Group seeds that occur in the same items at the same relative offsets, as in a shared passage, into spans.

    Returns two DataFrames. The first has each distinct `seed` with its span id (`stretch`), the first `item` that
    contains it, its position in that item (`anchor`) and `is_shared`. The second has each `item` of a shared span,
    with the `shift` from the anchors to its own positions. An item's threshold (`bar`) is the smaller of its
    `needed` score and the number of words covered by its seeds.
    """
    seeds = seeds.join(items.select("item", "needed"), "item").withColumn(
        "bar", F.least("needed", "seeded_words")
    )
    anchors = seeds.groupBy("seed").agg(
        F.expr("min(struct(item, item_place)).item_place AS anchor"),
        F.expr("min(item) < max(item) AS is_shared"),
    )
    seeds = spread_join(seeds, store(anchors), ["seed"]).withColumn(
        "shift", F.expr("item_place - anchor")
    )
    seed_spans = seeds.groupBy("seed", "anchor", "is_shared").agg(
        *map(
            F.expr,
            (
                "bit_xor(xxhash64(item, shift)) AS stretch",
                "min(item) AS item",
                "min(bar) AS least_bar",
            ),
        )
    )
    seed_spans = store(seed_spans)
    representative_seeds = store(
        seed_spans.filter("is_shared")
        .groupBy("stretch")
        .agg(F.min("seed").alias("seed"))
    )
    return seed_spans, store(
        spread_join(seeds, representative_seeds, ["seed"]).select(
            "stretch", "item", "shift", "bar"
        )
    )


def _expand_candidate_items(
    candidate_spans: DataFrame, span_items: DataFrame
) -> DataFrame:
    """Expand shared spans to the items whose threshold a document could reach, given each span's first alignment."""
    pairs = store(
        tiled_join(
            repartition_small_input(candidate_spans),
            span_items,
            ["stretch"],
            where="bound >= bar",
        )
    )
    eligible_pairs = (
        pairs.groupBy("row", "item", "bar")
        .agg(F.expr(_UPPER_BOUND_EXPR))
        .filter("bound >= bar")
    )
    start_bounds = ("low - shift AS low", "high - shift AS high")
    return store(
        pairs.join(eligible_pairs, ["row", "item"], "left_semi").selectExpr(
            *_CANDIDATE_PAIR_KEYS, *start_bounds, "is_shared"
        )
    )


def _aligned(
    seed_matches: DataFrame, passages: DataFrame, items: DataFrame
) -> DataFrame:
    """Align each matched passage-item pair once. `low` and `high` bound the item's start as implied by the seeds."""
    aggregations = (
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.bool_and("is_shared").alias("is_shared"),
    )
    candidates = store(seed_matches.groupBy(_CANDIDATE_PAIR_KEYS).agg(*aggregations))
    pairs = spread_join(
        repartition_small_input(candidates),
        passages.drop("seeds", "places"),
        ["row", "passage"],
    )
    pairs = spread_join(
        pairs, items.select("item", "item_words", "needed"), ["item"], like=candidates
    )
    alignment_schema = "aligned double, similarity double, leak_start long, leak_end long, is_leak boolean"
    return store(
        map_batches(
            pairs,
            _align_pairs,
            f"row long, passage long, item long, is_shared boolean, {alignment_schema}",
        )
    )


def _iter_word_hashes(
    texts: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice, word hashes and per-row word counts for each block of texts."""
    normalized = pc.replace_substring_regex(
        pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION_PATTERN, " "),
        _UNSPACED_SCRIPT_PATTERN,
        r" \1 ",
    )
    for rows, block in iter_text_blocks(pc.utf8_lower(normalized)):
        words = block.words(_LETTERS)
        yield rows, block.hashes(words).view(np.int64), words.counts


def _hash_ngrams(words: np.ndarray, width: int) -> np.ndarray:
    return hash_windows(words.view(np.uint64), width).view(np.int64)


def _split_list_array(lists: pa.Array) -> list[np.ndarray]:
    values, counts = flatten_list_array(lists)
    return np.split(values, counts_to_offsets(counts)[1:-1])


def _tokenize_items(
    batch: pa.RecordBatch, word_counts: Broadcast, rules: LeakRules
) -> Iterator[list]:
    """Yield each item's word hashes, skipping items too short and common for a match to indicate a leak."""
    total_words = max(word_counts.value.sum(), 1)
    max_log_prob = np.log(
        min(rules.max_seed_chance, rules.max_chance_copies / total_words)
    )
    for rows, words, counts in _iter_word_hashes(batch["text"]):
        log_probs = np.log(
            np.maximum(word_counts.value[words % _WORD_HASH_BUCKETS], 1) / total_words
        )
        is_unlikely = (counts > 0) & (
            np.bincount(counts_to_group_ids(counts), log_probs, len(counts))
            <= max_log_prob
        )
        is_eligible = (counts >= rules.short_below) | is_unlikely
        yield [
            batch["row"][rows].filter(is_eligible),
            to_list_array(words, counts).filter(is_eligible),
        ]


def _select_seeds(
    batch: pa.RecordBatch, word_counts: Broadcast, rules: LeakRules
) -> Iterator[list]:
    smoothed_counts = word_counts.value + 1
    word_log_probs = np.log(smoothed_counts / smoothed_counts.sum()).astype(np.float32)
    columns = []
    for item, words in zip(
        batch["item"].to_pylist(), _split_list_array(batch["item_words"])
    ):
        width = min(rules.seed_words, len(words))
        ngram_log_probs = np.convolve(
            word_log_probs[words % _WORD_HASH_BUCKETS], np.ones(width), "valid"
        )
        positions = np.flatnonzero(
            ngram_log_probs <= max(np.log(rules.max_seed_chance), ngram_log_probs.min())
        )
        seeded_words = width + np.minimum(np.diff(positions), width).sum()
        columns.append(
            np.broadcast_arrays(
                _hash_ngrams(words, width)[positions], item, positions, seeded_words
            )
        )
    yield list(np.hstack(columns))


def _prefilter_ngrams(
    words: np.ndarray, offsets: np.ndarray, sieve: BitmapFilter, width: int
) -> np.ndarray:
    """Return three rows (start, text index, hash) for the n-grams that lie within one text and pass the filter."""
    ngrams = _hash_ngrams(words, width)
    hits = np.flatnonzero(sieve.passes(ngrams))
    text_indices = np.searchsorted(offsets, hits, "right") - 1
    return np.stack([hits, text_indices, ngrams[hits]])[
        :, hits + width <= offsets[text_indices + 1]
    ]


def _extract_candidate_passages(
    batch: pa.RecordBatch, sieve: BitmapFilter, widths: list[int], reach: int
) -> Iterator[list]:
    """Yield passages with an n-gram that passes the bitmap filter, plus `reach` words of context on each side."""
    stride = max(_PASSAGE_WORDS, reach)
    for rows, words, counts in _iter_word_hashes(batch["text"]):
        offsets = counts_to_offsets(counts)
        candidates = np.hstack(
            [_prefilter_ngrams(words, offsets, sieve, width) for width in widths]
        )
        hits, text_indices, ngrams = candidates[
            :, np.argsort(candidates[0], kind="stable")
        ]
        positions = hits - offsets[text_indices]
        first_hits, hit_counts = find_equal_runs(hits - positions % stride)
        text_indices = text_indices[first_hits]
        starts = np.maximum(positions[first_hits] - reach, 0)
        lengths = (
            np.minimum(
                positions[first_hits + hit_counts - 1] + reach, counts[text_indices]
            )
            - starts
        )
        for chunk in iter_group_slices(
            counts_to_offsets(lengths), _MAX_WORDS_PER_BATCH
        ):
            hit_indices = concat_ranges(first_hits[chunk], hit_counts[chunk])
            yield [
                batch["row"][rows].take(text_indices[chunk]),
                positions[first_hits[chunk]] // stride,
                starts[chunk],
                to_list_array(
                    words[
                        concat_ranges(
                            offsets[text_indices[chunk]] + starts[chunk], lengths[chunk]
                        )
                    ],
                    lengths[chunk],
                ),
                to_list_array(ngrams[hit_indices], hit_counts[chunk]),
                to_list_array(positions[hit_indices], hit_counts[chunk]),
            ]


def _align_pairs(batch: pa.RecordBatch) -> Iterator[list]:
    """Align each item with the passage window implied by its seeds, padded by one item length on each side."""
    items = _split_list_array(batch["item_words"])
    passage_starts = batch["first"].to_numpy()
    item_lengths = np.array(list(map(len, items)))
    window_starts = np.maximum(
        batch["low"].to_numpy() - item_lengths - passage_starts, 0
    )
    window_ends = batch["high"].to_numpy() + 2 * item_lengths - passage_starts
    windows = [
        words[start:end]
        for words, start, end in zip(
            _split_list_array(batch["words"]), window_starts, window_ends
        )
    ]
    scores, starts, ends = compute_local_alignments(items, windows).T
    aligned_words = scores / MATCH
    leak_bounds = (
        passage_starts + window_starts + starts,
        passage_starts + window_starts + ends,
    )
    is_leak = aligned_words >= batch["needed"].to_numpy()
    yield [
        *batch.select([*_CANDIDATE_PAIR_KEYS, "is_shared"]).columns,
        aligned_words,
        aligned_words / item_lengths,
        *leak_bounds,
        is_leak,
    ]
