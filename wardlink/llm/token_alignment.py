"""Align two tokenizers on a corpus to transfer labels, logits or embeddings between their vocabularies.

Each text is split into *groups* at the byte offsets where both an A token and a B token end. A *link* is an A token
and a B token whose byte ranges overlap. Alignment runs map-side, and only counts of id pairs are shuffled.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlink.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    find_equal_runs,
    sum_by_group,
    counts_to_group_ids,
    iter_text_blocks,
)
from wardlink.llm.encoders import JointEncoder, TokenBatch, Vocabulary
from wardlink.llm.frames import (
    KeyedRows,
    map_batches,
    map_partitions,
    unique_column_name,
    store,
    text_bytes,
)
from wardlink.llm.galloping import intersect_token_offsets
from wardlink.operators.skew import spread_join

# Maximum number of id pair counts (17 bytes each) to broadcast. The remaining pairs are looked up with a join.
MAX_BROADCAST_PAIRS = 4_000_000

_ID_BITS = 20
_BLOCK_BYTES = 1 << 20
_PAIRS_PER_FLUSH = 1 << 21


class _AlignedBlock:
    """Both tokenizations of a block of texts and their alignment.

    `numerals` holds four strings per id: the id followed by a comma, a pipe, a semicolon and no delimiter.
    """

    def __init__(self, a: TokenBatch, b: TokenBatch, numerals: pa.Array):
        self.a, self.b, self.numerals = a, b, numerals
        self.overlaps = intersect_token_offsets(a.ends, a.counts, b.ends, b.counts)

    @cached_property
    def n_groups(self) -> np.ndarray:
        return np.diff(
            np.searchsorted(
                self.overlaps.a_group_lasts, counts_to_offsets(self.a.counts)
            )
        )

    @cached_property
    def n_links(self) -> np.ndarray:
        return np.diff(
            np.searchsorted(self.overlaps.a_links, counts_to_offsets(self.a.counts))
        )

    def groups(self) -> pa.Array:
        a_last_indices = self.overlaps.a_group_lasts
        b_last_indices = self.overlaps.b_group_lasts
        a_codes, b_codes = self.a.ids * 4, self.b.ids * 4
        a_codes[a_last_indices] += 1
        b_codes[b_last_indices] += 2
        b_codes[np.cumsum(self.b.counts[self.b.counts > 0]) - 1] += 1
        transitions = np.zeros(len(a_codes) + len(b_codes) + 1, bool)
        transitions[a_last_indices + b_last_indices + 2] = transitions[
            a_last_indices + np.r_[-1, b_last_indices][:-1] + 2
        ] = True
        is_b = np.logical_xor.accumulate(transitions[:-1])
        codes = np.empty(len(is_b), np.int32)
        codes[np.flatnonzero(~is_b)], codes[np.flatnonzero(is_b)] = a_codes, b_codes
        _, offsets, data_buffer = self.numerals.take(codes).buffers()
        bounds = np.frombuffer(offsets, np.int32)[
            counts_to_offsets(self.a.counts + self.b.counts)
        ]
        return pa.Array.from_buffers(
            pa.string(), len(bounds) - 1, [None, pa.py_buffer(bounds), data_buffer]
        )

    def link_tally(self) -> pa.Array:
        key_prefixes = (
            counts_to_group_ids(self.a.counts) << _ID_BITS | self.a.ids
        ) << _ID_BITS
        link_keys = np.sort(
            key_prefixes[self.overlaps.a_links] | self.b.ids[self.overlaps.b_links]
        )
        run_starts, link_counts = find_equal_runs(link_keys)
        return _pack_pair_counts(
            link_keys[run_starts] & ((1 << 2 * _ID_BITS) - 1),
            link_counts,
            np.searchsorted(run_starts, counts_to_offsets(self.n_links)),
        )


def _to_text_relative_indices(
    indices: np.ndarray, counts: np.ndarray, tokens: TokenBatch
) -> pa.Array:
    return to_list_array(
        (indices - np.repeat(counts_to_offsets(tokens.counts)[:-1], counts)).astype(
            np.int32
        ),
        counts,
    )


_OUTPUTS: Mapping[str, tuple[str, Callable]] = {
    "n_a": ("long", lambda block: block.a.counts),
    "n_b": ("long", lambda block: block.b.counts),
    "n_groups": ("long", lambda block: block.n_groups),
    "n_links": ("long", lambda block: block.n_links),
    "a_ids": ("array<int>", lambda block: to_list_array(block.a.ids, block.a.counts)),
    "b_ids": ("array<int>", lambda block: to_list_array(block.b.ids, block.b.counts)),
    "a_cuts": (
        "array<int>",
        lambda block: _to_text_relative_indices(
            block.overlaps.a_group_lasts + 1, block.n_groups, block.a
        ),
    ),
    "b_cuts": (
        "array<int>",
        lambda block: _to_text_relative_indices(
            block.overlaps.b_group_lasts + 1, block.n_groups, block.b
        ),
    ),
    "a_links": (
        "array<int>",
        lambda block: _to_text_relative_indices(
            block.overlaps.a_links, block.n_links, block.a
        ),
    ),
    "b_links": (
        "array<int>",
        lambda block: _to_text_relative_indices(
            block.overlaps.b_links, block.n_links, block.b
        ),
    ),
    "groups": ("string", _AlignedBlock.groups),
    "link_tally": ("binary", _AlignedBlock.link_tally),
}
OUTPUTS = tuple(_OUTPUTS)


def align_tokens(
    docs_df: DataFrame, a: Vocabulary, b: Vocabulary, outputs: Sequence[str] = OUTPUTS
) -> DataFrame:
    """Encode each `text`, prefixed with a space, with both tokenizers and add or replace the `outputs` columns.

    - `n_a`, `n_b`, `n_groups`, `n_links`: the number of tokens, groups and links in the text.
    - `a_ids`, `b_ids`: the token ids. `a_cuts`, `b_cuts`: the exclusive end token index of each group.
    - `a_links`, `b_links`: the indices of each link's two tokens.
    - `groups`: the ids serialized by group, e.g. `5,9|7;3|1,2`.
    - `link_tally`: packed counts of the linked id pairs, for `count_pairs` and `score_links`.

    A text that is null, empty, or does not round-trip byte for byte through both tokenizers has no tokens and yields
    zeros and empty values. A very long text is aligned whole in one task, using about 100 times its size in memory.
    Rows are processed independently, regardless of id. Other columns pass through, and empty input gives empty output.
    """
    max_vocab_size = max(len(a.token_bytes), len(b.token_bytes))
    if max_vocab_size > 1 << _ID_BITS:
        raise ValueError(
            f"A vocabulary may have {1 << _ID_BITS} ids, not {max_vocab_size}."
        )

    @F.arrow_udf(", ".join(f"{name} {_OUTPUTS[name][0]}" for name in outputs))
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = JointEncoder([a, b])
        numerals = pa.array(
            [
                f"{token_id}{delimiter}"
                for token_id in range(max_vocab_size)
                for delimiter in (",", "|", ";", "")
            ]
        )
        for texts in batches:
            blocks = (
                _AlignedBlock(*encoder.encode(block), numerals)
                for _, block in iter_text_blocks(texts, _BLOCK_BYTES)
            )
            columns = (
                [_OUTPUTS[name][1](aligned_block) for name in outputs]
                for aligned_block in blocks
            )
            yield pa.concat_arrays(
                [pa.StructArray.from_arrays(values, outputs) for values in columns]
            )

    struct_col = unique_column_name(docs_df, "aligned")
    aligned_df = docs_df.withColumn(struct_col, align(text_bytes()))
    return aligned_df.withColumns(
        {name: F.col(struct_col)[name] for name in outputs}
    ).drop(struct_col)


def count_pairs(aligned_df: DataFrame) -> DataFrame:
    """Build the translation table: each linked (`a_id`, `b_id`) pair with its document frequency, `documents`.

    `is_best` flags the pairs with the highest count for their A id, including ties. An A id has at most one row
    per B id.
    """
    partial_counts_df = map_partitions(
        aligned_df.select("link_tally"),
        _count_pairs_in_partition,
        "pair long, documents long",
    )
    return (
        partial_counts_df.groupBy("pair")
        .agg(F.sum("documents").alias("documents"))
        .selectExpr(
            f"int(pair >> {_ID_BITS}) AS a_id",
            f"int(pair % {1 << _ID_BITS}) AS b_id",
            "documents",
        )
        .selectExpr(
            "*", "documents = max(documents) OVER (PARTITION BY a_id) AS is_best"
        )
    )


def score_links(
    aligned_df: DataFrame, pairs_df: DataFrame, max_broadcast: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Score each document's links against `pairs_df`, adding `n_best` and `count_sum`.

    `n_best` counts the links flagged `is_best`, and `count_sum` sums the document frequencies of all links. Both are 0
    for a document without links, and links missing from `pairs_df` contribute to neither. Up to `max_broadcast` of the
    most frequent pairs are broadcast and the rest are joined, so that limit does not affect the result.
    """
    keyed_rows = KeyedRows.of(aligned_df, "doc_id")
    pairs_df = store(
        pairs_df.selectExpr(
            f"(bigint(a_id) << {_ID_BITS}) + b_id AS pair", "documents", "is_best"
        )
    )
    frequent_pairs = (
        pairs_df.filter(
            f"documents > {_find_broadcast_threshold(pairs_df, max_broadcast)}"
        )
        .toArrow()
        .sort_by("pair")
    )
    lookup_table = aligned_df.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in frequent_pairs.columns]
    )
    schema = (
        "row long, n_best long, count_sum long, pair array<long>, times array<long>"
    )
    scored_df = store(
        map_batches(
            keyed_rows.select(tally=F.col("link_tally")),
            partial(_look_up, table=lookup_table),
            schema,
        )
    )
    rare_pairs_df = spread_join(
        scored_df.selectExpr("row", "inline(arrays_zip(pair, times))"),
        pairs_df,
        ["pair"],
    )
    partial_scores_df = scored_df.drop("pair", "times").union(
        rare_pairs_df.selectExpr("row", "if(is_best, times, 0)", "times * documents")
    )
    score_cols = ("n_best", "count_sum")

    def extract_scores(scores: Column) -> dict[str, Column]:
        return {name: scores[name] for name in score_cols}

    return keyed_rows.attach(
        store(
            partial_scores_df.groupBy("row").agg(
                *(F.sum(name).alias(name) for name in score_cols)
            )
        ),
        extract_scores,
    )


def _find_broadcast_threshold(pairs_df: DataFrame, limit: int) -> int:
    """Return a document frequency that at most `limit` pairs exceed, using a histogram with power-of-two buckets."""
    histogram = pairs_df.groupBy(F.length(F.bin("documents"))).count().collect()
    for bit_length, count in sorted(histogram, reverse=True):
        if (limit := limit - count) < 0:
            return (1 << bit_length) - 1
    return 0


def _pack_pair_counts(
    pairs: np.ndarray, link_counts: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Pack one binary value per text: the number of pairs, then the compressed delta-encoded pairs and their counts.

    Bytes are grouped by significance (byte shuffling), which produces long runs of zeros.
    """
    codec, packed_counts = pa.Codec("zstd"), []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        entries = np.column_stack(
            [np.diff(pairs[start:end], prepend=0), link_counts[start:end]]
        ).astype("<i8", copy=False)
        compressed = codec.compress(entries.view(np.uint8).T.tobytes(), asbytes=True)
        packed_counts.append(
            (end - start).to_bytes(4) + compressed if start < end else b""
        )
    return pa.array(packed_counts, pa.binary())


def _unpack_pair_counts(
    packed_counts: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row slice, pairs, link counts and number of pairs per row for each block of rows."""
    codec = pa.Codec("zstd")
    for row_slice, block in iter_text_blocks(packed_counts):
        values = [
            block.data[start:end]
            for start, end in zip(block.bounds[:-1], block.bounds[1:])
        ]
        sizes = [int.from_bytes(value[:4]) for value in values]
        byte_planes = (
            codec.decompress(value[4:], 16 * size) if size else b""
            for value, size in zip(values, sizes)
        )
        entries = np.hstack(
            [np.frombuffer(buffer, np.uint8).reshape(16, -1) for buffer in byte_planes]
        )
        (deltas, link_counts), sizes = entries.T.copy().view("<i8").T, np.array(sizes)
        prefix_sums = counts_to_offsets(deltas)
        yield row_slice, prefix_sums[1:] - np.repeat(
            prefix_sums[counts_to_offsets(sizes)[:-1]], sizes
        ), link_counts, sizes


def _count_pairs_in_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Pre-aggregate document counts per pair within a partition, flushing above `_PAIRS_PER_FLUSH` to bound memory."""
    buffered: list[pa.Table] = []
    for batch in batches:
        pairs = np.concatenate(
            [pairs for _, pairs, _, _ in _unpack_pair_counts(batch["link_tally"])]
        )
        buffered.append(
            pa.table(list(np.unique(pairs, return_counts=True)), ["pair", "documents"])
        )
        aggregated = (
            pa.concat_tables(buffered)
            .group_by("pair", use_threads=False)
            .aggregate([("documents", "sum")])
        )
        buffered = [aggregated.rename_columns({"documents_sum": "documents"})]
        if aggregated.num_rows > _PAIRS_PER_FLUSH:
            yield from (
                output_batch.columns for output_batch in buffered.pop().to_batches()
            )
    yield from (
        output_batch.columns
        for counts in buffered
        for output_batch in counts.to_batches()
    )


def _look_up(batch: pa.RecordBatch, table: Broadcast) -> Iterator[list]:
    """Yield each row's partial scores from the broadcast table, plus its unmatched pairs and their link counts."""
    lookup_keys, doc_counts, is_best = table.value
    for row_slice, pairs, link_counts, sizes in _unpack_pair_counts(batch["tally"]):
        indices = np.searchsorted(lookup_keys, pairs)
        is_matched = indices < len(lookup_keys)
        is_matched[is_matched] = lookup_keys[indices[is_matched]] == pairs[is_matched]
        indices, match_counts = indices[is_matched], sum_by_group(
            is_matched.astype(np.int64), sizes
        )
        sums = (
            sum_by_group(link_counts[is_matched] * column[indices], match_counts)
            for column in (is_best, doc_counts)
        )
        yield [
            batch["row"][row_slice],
            *sums,
            *(
                to_list_array(column[~is_matched], sizes - match_counts)
                for column in (pairs, link_counts)
            ),
        ]
