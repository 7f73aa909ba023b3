"""Size-balanced sharding using sample-based range partitioning.

Records are ordered by text hash, which mixes sources and makes duplicates adjacent. The quantiles of a
size-weighted sample become the splitters (range boundaries). Exact statistics are computed for each range, and
oversized ranges are resampled and split again. The ranges of a heavily duplicated text are assigned to one shard
if they fit, and consecutive ranges fill the remaining capacity. A task sorts one range, never a whole shard. Only
the samples and one row per range are collected to the driver.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlink.llm.arrays import counts_to_offsets, find_equal_runs
from wardlink.llm.frames import KeyedRows, unique_column_name, store, text_bytes
from wardlink.sources.scratch import scratch_scope

# Cap on the target range count; beyond it, ranges get larger instead. This bounds all collected and broadcast data.
MAX_RANGES = 400_000

_SAMPLES_PER_RANGE = 16
_RANGE_BYTES = 256 << 20
_RANGE_ROWS = 2_000_000


def assign_shards(
    docs: DataFrame, num_shards: int, tolerance: float = 0.01
) -> DataFrame:
    """Add or overwrite the columns `size` (UTF-8 byte length of `text`, plus 1), `shard` and `slot`.

    Slots are numbered consecutively from 0 within each shard. A shard's byte size differs from the mean by at most
    `tolerance` times the mean or the size of the largest record, whichever is greater; a long text is never split.
    Identical texts go to the same shard. Large duplicate groups are placed first, in descending size order, and a
    group is split by `doc_id` only if it would push even the least loaded shard above the mean shard size.

    Null text is treated as empty, and empty input produces empty output. Rows with the same text and ID, including
    nulls, count as one record and take consecutive slots, and the result is independent of input partitioning. Only
    if such rows exceed a range's limits and outnumber the shards are all rows given a surrogate key, in a
    materialized copy, so that they can be split.
    """
    if num_shards < 1 or tolerance <= 0 or 2 * num_shards / tolerance > MAX_RANGES:
        raise ValueError(
            f"shards and tolerance must be positive, and shards / tolerance at most {MAX_RANGES // 2}."
        )
    ranges = _find_ranges(docs, "doc_id", tolerance / num_shards)
    if not (
        ranges.is_overfull(tolerance / num_shards) & (ranges.rows > num_shards)
    ).any():
        return _assign_docs_to_shards(docs, "doc_id", ranges, num_shards)
    rows = KeyedRows.of(docs, "doc_id")
    return _assign_docs_to_shards(
        rows.frame,
        rows.key,
        _find_ranges(rows.frame, rows.key, tolerance / num_shards),
        num_shards,
    ).drop(rows.key)


def write_shards(
    docs: DataFrame, output_path: str, num_shards: int, tolerance: float = 0.01
) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard."""
    sharded = assign_shards(docs, num_shards, tolerance)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_path
    )


class _Ranges(NamedTuple):
    """Range boundaries and statistics. Range `i` covers the keys in `[splitters[i - 1], splitters[i])`."""

    splitters: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    records: np.ndarray
    is_one_group: np.ndarray
    largest_row: np.ndarray
    least_group: np.ndarray

    def limits(self, share: float) -> tuple[float, float]:
        """Return the byte and row limits per range, sized for one task and capped at `share` of the total bytes."""
        total_bytes = float(self.sizes.sum())
        total_rows = float(self.rows.sum())
        max_bytes = min(
            share * total_bytes, max(_RANGE_BYTES, 2 * total_bytes / MAX_RANGES)
        )
        return max(max_bytes, 1), max(_RANGE_ROWS, 2 * total_rows / MAX_RANGES)

    def is_overfull(self, share: float) -> np.ndarray:
        """Return a mask of ranges over the limits. A range of identical texts may be as large as the largest text."""
        max_bytes, max_rows = self.limits(share)
        max_bytes = np.maximum(max_bytes, self.is_one_group * self.largest_row.max())
        return (self.sizes > max_bytes) | (self.rows > max_rows)


def _build_key_and_size_columns(id_column: str) -> tuple[Column, Column, Column]:
    return (
        F.xxhash64(text_bytes()),
        F.xxhash64(id_column),
        F.octet_length(text_bytes()).cast("long") + 1,
    )


def _assign_ranges_to_shards(ranges: _Ranges, num_shards: int) -> np.ndarray:
    """Return the shard ID of each range.

    Multi-range duplicate groups that fit in one shard are placed first. Other ranges are assigned by byte midpoint.
    """
    shard_ids = np.full(len(ranges.sizes), -1)
    capacity = np.full(num_shards, ranges.sizes.sum() / num_shards)
    single_group = np.flatnonzero(ranges.is_one_group)
    split_groups = [
        single_group[start : start + count]
        for start, count in zip(*find_equal_runs(ranges.least_group[single_group]))
        if count > 1
    ]
    for group in sorted(split_groups, key=lambda group: -ranges.sizes[group].sum()):
        if ranges.sizes[group].sum() <= capacity.max():
            shard_ids[group] = capacity.argmax()
            capacity[capacity.argmax()] -= ranges.sizes[group].sum()
    sizes = ranges.sizes[shard_ids < 0]
    shard_ids[shard_ids < 0] = np.searchsorted(
        np.cumsum(capacity)[:-1], counts_to_offsets(sizes)[:-1] + sizes / 2, "right"
    )
    return shard_ids


def _assign_docs_to_shards(
    docs: DataFrame, id_column: str, ranges: _Ranges, num_shards: int
) -> DataFrame:
    text_hash, id_hash, size = _build_key_and_size_columns(id_column)
    shard_ids = _assign_ranges_to_shards(ranges, num_shards)
    order = np.argsort(shard_ids, kind="stable")
    first_slot = np.empty_like(shard_ids)
    row_offsets = counts_to_offsets(ranges.rows[order])[:-1]
    first_slot[order] = (
        row_offsets - row_offsets[np.searchsorted(shard_ids[order], shard_ids[order])]
    )
    lookup_range = _build_range_lookup(
        docs.sparkSession, ranges.splitters, shard=shard_ids, first_slot=first_slot
    )

    temp_column = unique_column_name(docs, "range")
    range_info = F.col(temp_column)
    row_index = (
        F.row_number().over(
            Window.partitionBy(range_info["number"]).orderBy(
                range_info["group"], id_column
            )
        )
        - 1
    )
    output_columns = {
        "size": range_info["size"],
        "shard": range_info["shard"].cast("int"),
        "slot": range_info["first_slot"] + row_index,
    }
    docs_with_range = docs.withColumn(
        temp_column,
        lookup_range(text_hash, id_hash)
        .withField("size", size)
        .withField("group", text_hash),
    )
    return docs_with_range.withColumns(output_columns).drop(temp_column)


@scratch_scope()
def _find_ranges(docs: DataFrame, id_column: str, share: float) -> _Ranges:
    """Split the key space until every range is within the limits or contains a single record."""
    text_hash, id_hash, size = _build_key_and_size_columns(id_column)
    records = docs.groupBy(text_hash.alias("group"), id_hash.alias("member"))
    records = store(records.agg(F.sum(size).alias("size"), F.count("*").alias("rows")))
    ranges = _compute_range_stats(records, np.empty(0, "S16"))
    iteration = 0
    max_bytes, max_rows = ranges.limits(share)
    # Target half the limit so that few of the new ranges end up oversized.
    weight = (
        2
        * _SAMPLES_PER_RANGE
        * F.greatest(F.col("size") / max_bytes, F.col("rows") / max_rows)
    )
    while (needs_split := ranges.is_overfull(share) & (ranges.records > 1)).any():
        uniform_draw = F.xxhash64("group", "member", F.lit(iteration)) / 2.0**64 + 0.5
        lookup_range = _build_range_lookup(
            records.sparkSession, ranges.splitters, is_overfull=needs_split
        )
        sample = records.filter(uniform_draw <= weight).filter(
            lookup_range("group", "member")["is_overfull"] == 1
        )
        sample = sample.select(
            "group", "member", F.greatest(weight, F.lit(1.0)).alias("weight")
        ).toArrow()
        ranges = _compute_range_stats(
            records, np.union1d(ranges.splitters, _quantile_splitters(sample, ranges))
        )
        iteration += 1
    return ranges


def _quantile_splitters(sample: pa.Table, ranges: _Ranges) -> np.ndarray:
    """Return new splitters at the sample's weighted quantiles.

    Splits before the duplicate group at each quantile, and also after it if it is a heavy hitter. Ranges with a
    single group are split by ID hash.
    """
    text_hashes, id_hashes = (
        sample[name].to_numpy().view(np.uint64) for name in ("group", "member")
    )
    order = np.lexsort([id_hashes, text_hashes])
    text_hashes = text_hashes[order]
    id_hashes = id_hashes[order]
    weights = sample["weight"].to_numpy()[order]
    split_by_id = (
        ranges.is_one_group[
            np.searchsorted(
                ranges.splitters, _encode_sort_keys(text_hashes, id_hashes), "right"
            )
        ]
        == 1
    )
    lower = _encode_sort_keys(text_hashes, id_hashes * split_by_id)
    upper = _encode_sort_keys(text_hashes + ~split_by_id, (id_hashes + 1) * split_by_id)
    run_starts, counts = find_equal_runs(lower)
    cumulative_weights = np.concatenate([[0], np.cumsum(weights)]) / _SAMPLES_PER_RANGE
    start = cumulative_weights[run_starts]
    end = cumulative_weights[run_starts + counts]
    return np.concatenate(
        [
            lower[run_starts[np.floor(end) > np.floor(start)]],
            upper[run_starts[end - start >= 1]],
        ]
    )


def _compute_range_stats(records: DataFrame, splitters: np.ndarray) -> _Ranges:
    is_one_group = "bigint(min(group) = max(group))"
    agg_exprs = (
        "sum(size)",
        "sum(rows)",
        "count(*)",
        is_one_group,
        "max(size div rows)",
        "min(group)",
    )
    range_id = _build_range_lookup(records.sparkSession, splitters)("group", "member")[
        "number"
    ].alias("number")
    range_ids, *agg_columns = (
        records.select("*", range_id)
        .groupBy("number")
        .agg(*map(F.expr, agg_exprs))
        .toArrow()
        .columns
    )
    stats = np.zeros((len(agg_exprs), len(splitters) + 1), np.int64)
    stats[:, range_ids.to_numpy()] = [column.to_numpy() for column in agg_columns]
    return _Ranges(splitters, *stats)


def _encode_sort_keys(text_hashes: np.ndarray, id_hashes: np.ndarray) -> np.ndarray:
    """Encode hash pairs as byte strings that sort in the same order as the unsigned integer pairs."""
    return (
        np.column_stack([text_hashes.view(np.uint64), id_hashes.view(np.uint64)])
        .astype(">u8")
        .view("S16")
        .ravel()
    )


def _build_range_lookup(
    spark: SparkSession, splitters: np.ndarray, **range_fields: np.ndarray
) -> Callable[..., Column]:
    """Build a UDF that maps the two key columns to a struct of their range's `number` and `range_fields`."""
    fields = {"number": np.arange(len(splitters) + 1), **range_fields}
    structs = pa.StructArray.from_arrays(
        [values.astype(np.int64) for values in fields.values()], list(fields)
    )
    broadcast_ranges = spark.sparkContext.broadcast((splitters, structs))

    @F.arrow_udf(f"struct<{', '.join(f'{name}: long' for name in fields)}>")
    def lookup_range(text_hashes: pa.Array, id_hashes: pa.Array) -> pa.Array:
        boundaries, values = broadcast_ranges.value
        return values.take(
            np.searchsorted(
                boundaries,
                _encode_sort_keys(text_hashes.to_numpy(), id_hashes.to_numpy()),
                "right",
            )
        )

    return lookup_range
