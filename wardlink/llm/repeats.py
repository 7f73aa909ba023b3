"""Exact substring deduplication using a distributed suffix array.

A *window* is the first `length` bytes of a suffix, and its *anchor* (minimizer) is its quarter-length substring
with the lowest hash. Identical windows have the same anchor at the same offset, so anchors partition the suffix
array into buckets that can be sorted independently. Adjacent windows usually share an anchor and are shuffled
together as one *piece*.

1. Count the anchors only. A bucket with a single piece is already sorted, so its piece is never extracted.
2. Extract and deduplicate the remaining pieces, and split oversized buckets using longer substrings as keys.
3. Sort each bucket with a deep-shallow suffix sort. A window that equals neither neighbour is unique.

Only unique windows are joined back. Each belongs to one row, so a passage's cost does not depend on its frequency.
Full texts are shuffled twice, to join them with the results of steps 1 and 3.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlink.llm.arrays import (
    TextBlock,
    counts_to_offsets,
    find_equal_runs,
    flatten_list_array,
    counts_to_group_ids,
    concat_ranges,
    iter_group_slices,
    hash_spans,
    iter_text_blocks,
    find_true_runs,
)
from wardlink.llm.frames import (
    KeyedRows,
    map_batches,
    map_partitions,
    store,
    materialize_result,
    text_bytes,
)
from wardlink.llm.suffix_sort import sort_suffixes
from wardlink.operators.skew import spread_join

_WINDOWS_PER_BATCH = 1 << 16
_PIECES_PER_BATCH = 2_000
_HASH_BASE = 0x9E3779B1


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 200, bucket_pieces: int = 4_000
) -> DataFrame:
    """Remove every byte of `text` covered by a substring of `length` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and repeats within a text. Matches never span two texts.
    Adds or overwrites these columns:

    - `removed`: the maximal removed spans, as `start` and exclusive `end` offsets in UTF-8 bytes.
    - `kept_bytes`: the remaining bytes. Removal may split a character; use `make_valid_utf8` to repair the result.

    Null text is treated as empty, and texts shorter than `length` are unchanged. Each row is a separate document
    regardless of `doc_id`, so duplicate rows match each other. Empty input produces empty output. `bucket_pieces`
    is the maximum number of pieces sorted in one bucket; it bounds memory use without affecting the result. A very
    long text is split and reassembled by a single task, using a few times its size in memory.
    """
    if length < 1 or bucket_pieces < 1:
        raise ValueError("length and bucket_pieces must be positive.")
    spark = docs.sparkSession
    keyed_rows = KeyedRows.of(docs, "doc_id")
    texts = keyed_rows.select(text=text_bytes())

    def find_unique_windows() -> DataFrame:
        unique_anchor_edges = store(
            _runs_to_edges(_find_unique_anchor_runs(texts, length))
        )
        extract = partial(_extract_pieces, length=length)
        pieces = map_batches(
            texts.join(unique_anchor_edges, "row", "left"),
            extract,
            "row long, start long, lead int, bytes binary",
        )
        buckets = (
            _build_bounded_buckets(pieces, length, bucket_pieces)
            .repartition("bucket")
            .sortWithinPartitions("bucket")
        )
        unique_runs = map_partitions(
            buckets,
            partial(_find_unique_window_runs, length=length),
            "row long, start long, end long",
        )
        all_edges = unique_anchor_edges.unionByName(_runs_to_edges(unique_runs))
        return all_edges.groupBy("row").agg(
            F.expr("sort_array(flatten(collect_list(edges))) AS edges")
        )

    @F.arrow_udf(
        "struct<removed: array<struct<start: long, end: long>>, kept_bytes: binary>"
    )
    def remove_spans(texts: pa.Array, edges: pa.Array) -> pa.Array:
        return _remove_duplicate_spans(texts, edges, length)

    def build_output_columns(unique_windows: Column) -> dict[str, Column]:
        result = remove_spans(text_bytes(), unique_windows["edges"])
        return {"removed": result["removed"], "kept_bytes": result["kept_bytes"]}

    return keyed_rows.attach(
        materialize_result(spark, find_unique_windows), build_output_columns
    )


def _anchor_length(length: int) -> int:
    return max(1, length // 4)


def _find_unique_anchor_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return the runs of windows whose anchor is not shared with any other run."""

    def iter_hashed_runs(batch: pa.RecordBatch) -> Iterator[list]:
        for row_slice, block in iter_text_blocks(batch["text"]):
            for text_ids, starts, counts, anchors in _iter_anchor_runs(block, length):
                chunk = block.data[anchors[0] : anchors[-1] + length]
                hashes = hash_spans(
                    chunk,
                    anchors - anchors[0],
                    np.full(len(anchors), _anchor_length(length)),
                )
                starts = starts - block.bounds[text_ids]
                yield [
                    hashes.view(np.int64),
                    batch["row"][row_slice].take(text_ids),
                    starts,
                    starts + counts,
                ]

    runs = map_batches(
        texts, iter_hashed_runs, "anchor long, row long, start long, end long"
    )
    run_aggs = (F.min(name).alias(name) for name in ("row", "start", "end"))
    return (
        runs.groupBy("anchor")
        .agg(F.count("*").alias("runs"), *run_aggs)
        .filter("runs = 1")
        .drop("anchor", "runs")
    )


def _runs_to_edges(runs: DataFrame) -> DataFrame:
    """Collect disjoint runs into one sorted list of start and end offsets per row, merging adjacent runs."""
    offset_aggs = F.expr("collect_list(start) AS starts"), F.expr(
        "collect_list(end) AS ends"
    )
    edges_expr = "sort_array(concat(array_except(starts, ends), array_except(ends, starts))) AS edges"
    return (
        runs.repartition("row")
        .groupBy("row")
        .agg(*offset_aggs)
        .selectExpr("row", edges_expr)
    )


def _build_bounded_buckets(
    pieces: DataFrame, length: int, max_pieces: int
) -> DataFrame:
    """Deduplicate pieces, counting their `copies`, and assign them to buckets of at most `max_pieces`."""
    pieces = pieces.withColumn("copies", F.lit(1))
    completed = []
    width = 1 << (length - _anchor_length(length)).bit_length()
    while True:
        pieces = store(_split_pieces(pieces, length, width))
        oversized = store(
            pieces.groupBy("bucket")
            .agg(F.count("*").alias("crowd"))
            .filter(f"crowd > {max_pieces}")
        )
        if width == 1 or oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, pieces)
        flagged = spread_join(pieces, oversized, ["bucket"], "left")
        completed.append(flagged.filter("crowd IS NULL").drop("crowd"))
        pieces = flagged.filter("crowd IS NOT NULL").drop("crowd")
        width = max(1, width // 8)


def _split_pieces(pieces: DataFrame, length: int, width: int) -> DataFrame:
    """Split pieces wherever the anchor's offset within the window crosses a multiple of `width`.

    `lead` is that offset in a piece's first window; the offset decreases by one with each subsequent window. Each
    resulting piece is bucketed by the bytes common to all windows in its offset range. At width 1, that is the
    entire window.
    """
    max_offset = length - _anchor_length(length)
    return (
        pieces.selectExpr("*", f"lead - octet_length(bytes) + {length} AS trail")
        .selectExpr(
            "*", f"explode(sequence(trail - trail % {width}, lead, {width})) AS low"
        )
        .selectExpr("*", f"least(low + {width - 1}, {max_offset}) AS high")
        .selectExpr("*", "greatest(lead - high, 0) AS skipped")
        .selectExpr(
            f"xxhash64(low, high, substring(bytes, lead - low + 1, {length} + low - high)) AS bucket",
            f"substring(bytes, skipped + 1, lead - skipped - greatest(trail, low) + {length}) AS bytes",
            "lead - skipped AS lead",
            "start + skipped AS start",
            "row",
            "copies",
        )
        .groupBy("bucket", "lead", "bytes")
        .agg(
            F.sum("copies").alias("copies"),
            F.min("row").alias("row"),
            F.min("start").alias("start"),
        )
    )


def _iter_anchor_runs(
    block: TextBlock, length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of window runs that share an anchor, as (text indices, start offsets, sizes, anchor offsets)."""
    data = np.frombuffer(block.data, np.uint8)
    last_starts = block.bounds[1:] - length
    for offset in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
        anchors = _find_window_anchors(
            data[offset : offset + _WINDOWS_PER_BATCH + length - 1], length
        )
        splits = np.concatenate(
            [
                find_equal_runs(anchors)[0],
                block.bounds - offset,
                last_starts + 1 - offset,
            ]
        )
        splits = np.sort(np.clip(splits, 0, len(anchors)))
        counts = np.diff(splits)
        splits = splits[:-1][counts > 0]
        counts = counts[counts > 0]
        text_ids = np.searchsorted(block.bounds, splits + offset, "right") - 1
        in_bounds = splits + offset <= last_starts[text_ids]
        if in_bounds.any():
            yield text_ids[in_bounds], splits[in_bounds] + offset, counts[
                in_bounds
            ], anchors[splits[in_bounds]].astype(np.int64) + offset


def _find_window_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return the start offset of each window's anchor. Hashes and sliding minima are both computed by doubling."""
    hashes = (data + np.uint32(1)) * np.uint32(_HASH_BASE)
    covered = 1
    anchor_length = _anchor_length(length)
    while covered < anchor_length:
        step = min(covered, anchor_length - covered)
        hashes = (hashes[:-step] + (hashes[step:] ^ (hashes[step:] >> 15))) * np.uint32(
            _HASH_BASE
        )
        covered += step
    minima = (hashes.astype(np.uint64) << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered = anchor_length
    while covered < length:
        step = min(covered - anchor_length + 1, length - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima.astype(np.uint32)


def _find_uncovered_windows(
    block: TextBlock, edges: pa.Array, length: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start and end of each run of windows not covered by `edges`."""
    values, counts = flatten_list_array(edges)
    offsets = counts_to_offsets(counts + 2)
    padded_edges = np.zeros(offsets[-1], np.int64)
    padded_edges[concat_ranges(offsets[:-1] + 1, counts)] = values
    padded_edges[offsets[1:] - 1] = np.diff(block.bounds) - length + 1
    starts = padded_edges[::2]
    ends = padded_edges[1::2]
    is_nonempty = starts < ends
    return (
        counts_to_group_ids(counts // 2 + 1)[is_nonempty],
        starts[is_nonempty],
        ends[is_nonempty],
    )


def _extract_pieces(batch: pa.RecordBatch, length: int) -> Iterator[list]:
    for row_slice, block in iter_text_blocks(batch["text"]):
        text_ids, run_starts, run_ends = _find_uncovered_windows(
            block, batch["edges"][row_slice], length
        )
        sizes = run_ends - run_starts + length - 1
        segments = TextBlock(
            b"".join(
                _slice_bytes(block.data, block.bounds[text_ids] + run_starts, sizes)
            ),
            counts_to_offsets(sizes),
        )
        for segment_ids, starts, counts, anchors in _iter_anchor_runs(segments, length):
            yield [
                batch["row"][row_slice].take(text_ids[segment_ids]),
                run_starts[segment_ids] + starts - segments.bounds[segment_ids],
                anchors - starts,
                _slice_bytes(segments.data, starts, counts + length - 1),
            ]


def _slice_bytes(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    return [
        data[start:end]
        for start, end in zip(starts.tolist(), (starts + sizes).tolist())
    ]


def _find_unique_window_runs(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[list]:
    """Yield the runs of unique windows from pieces sorted by bucket."""
    for pieces in _rebatch_by_bucket(batches):
        ((_, block),) = iter_text_blocks(pieces["bytes"], pieces["bytes"].nbytes)
        window_counts = np.diff(block.bounds) - length + 1
        piece_ids = counts_to_group_ids(window_counts)
        offsets = concat_ranges(0, window_counts)
        bucket_keys = (
            counts_to_group_ids(find_equal_runs(pieces["bucket"].to_numpy())[1])
            * length
            + pieces["lead"].to_numpy()
        )
        order, ties = sort_suffixes(
            block.data,
            block.bounds[piece_ids] + offsets,
            bucket_keys[piece_ids] - offsets,
            length,
        )

        is_unique = (pieces["copies"].to_numpy() == 1)[piece_ids]
        is_unique[order[ties | np.roll(ties, -1)]] = False
        runs = find_true_runs(is_unique, counts_to_offsets(window_counts))
        starts = (
            pieces["start"].to_numpy()[piece_ids[runs.starts]] + offsets[runs.starts]
        )
        yield [
            pieces["row"].take(piece_ids[runs.starts]),
            starts,
            starts + runs.lengths,
        ]


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches into small batches without splitting any bucket."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        starts, _ = find_equal_runs(batch["bucket"].to_numpy())
        for bucket_slice in iter_group_slices(starts, _PIECES_PER_BATCH):
            yield batch[starts[bucket_slice.start] : starts[bucket_slice.stop]]
        remainder = [batch[starts[-1] :]]
    yield from remainder


def _remove_duplicate_spans(texts: pa.Array, edges: pa.Array, length: int) -> pa.Array:
    """Return each text's removed spans and remaining bytes, given the edges of its unique window runs."""
    results = []
    for row_slice, block in iter_text_blocks(texts):
        text_ids, starts, ends = _find_uncovered_windows(
            block, edges[row_slice], length
        )
        is_removed = np.zeros(len(block.data), bool)
        for start, end in zip(
            (block.bounds[text_ids] + starts).tolist(),
            (block.bounds[text_ids] + ends).tolist(),
        ):
            is_removed[start : end + length - 1] = True
        runs = find_true_runs(is_removed, block.bounds)
        starts = runs.starts - np.repeat(block.bounds[:-1], runs.counts)
        list_offsets = counts_to_offsets(runs.counts)
        spans = pa.StructArray.from_arrays(
            [starts, starts + runs.lengths], ["start", "end"]
        )
        kept_offsets = (
            block.bounds - counts_to_offsets(runs.lengths)[list_offsets]
        ).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(kept_offsets),
            pa.py_buffer(np.frombuffer(block.data, np.uint8)[~is_removed]),
        ]
        kept_bytes = pa.Array.from_buffers(pa.binary(), block.size, buffers)
        removed_spans = pa.ListArray.from_arrays(list_offsets.astype(np.int32), spans)
        results.append(
            pa.StructArray.from_arrays(
                [removed_spans, kept_bytes], ["removed", "kept_bytes"]
            )
        )
    return pa.concat_arrays(results)
