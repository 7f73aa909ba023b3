"""Per-language interpolated, modified Kneser-Ney language models (Chen and Goodman, 1998), trained with Spark.

Tokens are UTF-8 bytes, so no script needs a tokenizer and estimation has no hot keys: a context has at most
256 continuations, and an n-gram at most 256 extensions. Counts are neither sampled nor capped.

A model is stored as sorted arrays of hashes with one weight each. The log probability of a byte is the sum,
over all orders, of the backoff weight of its context and the gain of its n-gram, where present.
The most frequent n-grams cover nearly all of any text, so their sums are precomputed and broadcast.
Any other n-gram starts from the sum for its longest frequent suffix and looks up the remaining weights in the shards.
Lookup requests are batched into one row per text block and shard, so the model can be arbitrarily large.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlink.llm.arrays import (
    TextBlock,
    counts_to_offsets,
    uint64_windows,
    find_equal_runs,
    iter_label_groups,
    mix,
    concat_ranges,
    iter_text_blocks,
)
from wardlink.llm.frames import map_batches, map_partitions, store, materialize_result
from wardlink.operators.skew import spread_join

MAX_ORDER = 5
# Limits the data collected to the driver and broadcast, at 12 bytes per n-gram.
MAX_COMMON_NGRAMS = 8_000_000

# Safe as sentinels because neither byte occurs in UTF-8.
_START, _END = b"\xfe", b"\xff"
_UNIFORM_PROBABILITY = 1 / 256
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_REQUEST_DTYPE = np.dtype([("hash", "<u8"), ("row", "<i8"), ("uses", "<u4")])
_RESPONSE_DTYPE = np.dtype([("row", "<i8"), ("weight", "<f8")])

_SHARD_ENTRIES = 1 << 18
_QUEUE_BYTES = 64 << 20
_BLOCK_BYTES = 1 << 20
_MAX_BUFFERED_NGRAMS = 1 << 19
# An n-gram and the index of its text within a block are packed into one 64-bit sort key.
_TEXT_INDEX_BITS = 64 - 8 * MAX_ORDER


@dataclass(frozen=True)
class KneserNeyModel:
    """Sharded model with all entries in `shards` and precomputed sums for the most frequent n-grams in `common`.

    Both have one row per `shard` (out of `n_shards`), holding sorted `hashes` and their `weights` as raw arrays.
    They are ordinary DataFrames that can be saved anywhere and loaded into a model of the same order.
    """

    shards: DataFrame
    common: DataFrame
    order: int

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        order: int = MAX_ORDER,
        min_count: int = 1,
        common_grams: int = MAX_COMMON_NGRAMS,
    ) -> KneserNeyModel:
        """Fit on all n-grams in the (`lang`, `text`) rows. Null text counts as empty; null `lang` is its own language.

        N-grams that occur fewer than `min_count` times are pruned, and their probability mass goes to backoff.
        Use 2 when scoring the training data, or gibberish would score well by matching its own n-grams.
        `common_grams` only controls where an n-gram's weights are summed and does not affect results.
        """
        if not 1 <= order <= MAX_ORDER or common_grams > MAX_COMMON_NGRAMS:
            raise ValueError(
                f"order must be from 1 to {MAX_ORDER}, and common_grams at most {MAX_COMMON_NGRAMS}."
            )

        def build_tables() -> DataFrame:
            entries, ngrams = _estimate_model(texts, order, min_count)
            common = _build_sorted_shards(
                _select_frequent_ngrams(ngrams, common_grams)
            ).withColumn("is_common", F.lit(True))
            return common.union(
                _build_sorted_shards(entries.filter("weight != 0")).withColumn(
                    "is_common", F.lit(False)
                )
            )

        tables = materialize_result(texts.sparkSession, build_tables)
        return cls(
            tables.filter("NOT is_common").drop("is_common"),
            tables.filter("is_common").drop("is_common"),
            order,
        )

    def log_probabilities(self, texts: DataFrame) -> DataFrame:
        """Return the natural `log_probability` per `row` of (`row`, `lang`, `text`), including the end-of-text token.

        Languages missing from the model fall back to a uniform distribution over bytes.
        """
        n_shards = self.shards.select(F.max("n_shards")).first()[0] or 1
        score_batch = partial(
            _score_texts,
            common=self._broadcast_common(),
            order=self.order,
            n_shards=n_shards,
        )
        partials = store(
            map_batches(
                texts,
                score_batch,
                "row long, weight double, shard long, requests binary",
            )
        )
        sums = partials.filter("shard IS NULL").select("row", "weight")
        requests = partials.filter("shard IS NOT NULL")
        if not requests.isEmpty():
            sums = sums.union(
                self._answers(
                    requests.selectExpr("row AS block", "shard", "requests"), n_shards
                )
            )
        return sums.groupBy("row").agg(F.sum("weight").alias("log_probability"))

    def _broadcast_common(self) -> Broadcast:
        """Broadcast `common`. Shards are range-partitioned by hash, so concatenating them in order keeps it sorted."""
        shards = sorted(self.common.collect(), key=lambda shard: shard.shard)
        arrays = _unpack_shard(
            *(
                b"".join(shard[name] for shard in shards)
                for name in ("hashes", "weights")
            )
        )
        return self.common.sparkSession.sparkContext.broadcast(arrays)

    def _answers(self, requests: DataFrame, n_shards: int) -> DataFrame:
        """Resolve lookup requests into partial sums per `row`. Shards are replicated across tasks under heavy load."""
        n_replicas = math.ceil(
            requests.select(F.sum(F.length("requests"))).first()[0]
            / n_shards
            / _QUEUE_BYTES
        )
        requests = requests.withColumn("copy", F.pmod(F.xxhash64("block"), n_replicas))
        shards = self.shards.selectExpr(
            "shard",
            "hashes",
            "weights",
            f"explode(sequence(0L, {n_replicas - 1})) AS copy",
        )
        queues = shards.unionByName(requests, allowMissingColumns=True).repartition(
            "shard", "copy"
        )
        queues = queues.sortWithinPartitions(
            "shard", "copy", F.asc_nulls_first("block")
        )
        responses = map_partitions(
            queues, _lookup_shard_weights, "block long, answers binary"
        ).repartition("block")
        return map_batches(
            responses.sortWithinPartitions("block"),
            _aggregate_responses,
            "row long, weight double",
        )


def _estimate_model(
    texts: DataFrame, order: int, min_count: int
) -> tuple[DataFrame, DataFrame]:
    """Return the model entries (language `salt`, `kind`, `gram`, `weight`) and each n-gram's `uses` and `probability`.

    Kind `n` holds an n-gram's log gain over its backoff estimate; kind `-n` holds its context's backoff weight.
    """
    partial_counts = map_partitions(
        texts, partial(_count_ngrams, order=order), "salt long, gram long, n long"
    )
    highest_order_counts = store(
        partial_counts.groupBy("salt", "gram").agg(F.sum("n").alias("n"))
    )
    counts = {order: highest_order_counts.withColumn("uses", F.col("n"))}
    for size in range(order - 1, 0, -1):
        # Lower orders use continuation counts: the number of distinct bytes that precede the n-gram.
        extensions = counts[size + 1].groupBy("salt", _ngram_suffix(size).alias("gram"))
        counts[size] = store(
            extensions.agg(F.count("*").alias("n"), F.sum("uses").alias("uses"))
        )

    all_counts = (
        table.withColumn("size", F.lit(size)) for size, table in counts.items()
    )
    discounts = store(_estimate_discounts(reduce(DataFrame.union, all_counts)))
    discount = f"if(uses < {min_count}, n, element_at(discounts, int(least(n, 3)))) AS discount"
    entries, estimates, latest_estimate = [], [], None
    for size in range(1, order + 1):
        ngrams = spread_join(counts[size], discounts.filter(f"size = {size}"), ["salt"])
        ngrams = ngrams.selectExpr("salt", "gram", "n", "uses", discount)
        if latest_estimate is None:
            ngrams = ngrams.withColumn("lower", F.lit(_UNIFORM_PROBABILITY))
        else:
            lower_order = latest_estimate.selectExpr(
                "salt", "gram AS suffix", "probability AS lower"
            )
            ngrams = ngrams.withColumn("suffix", _ngram_suffix(size - 1)).join(
                lower_order, ["salt", "suffix"]
            )
        context_window = "OVER (PARTITION BY salt, gram >> 8)"
        latest_estimate = store(
            ngrams.selectExpr(
                "*",
                f"sum(n) {context_window} AS total",
                f"sum(discount) {context_window} AS spared",
            )
            .selectExpr(
                "*",
                "spared / total AS backoff",
                "(n - discount + spared * lower) / total AS probability",
            )
            .withColumn("weight", F.expr("float(ln(probability / backoff / lower))"))
            .select("salt", "gram", "uses", "probability", "backoff", "weight")
        )
        contexts = latest_estimate.groupBy("salt", F.expr("gram >> 8 AS gram")).agg(
            F.expr("float(ln(max(backoff))) AS weight")
        )
        estimates.append(latest_estimate.withColumn("kind", F.lit(size)))
        entries += [estimates[-1], contexts.withColumn("kind", F.lit(-size))]
    entries = (df.select("salt", "kind", "gram", "weight") for df in entries)
    return reduce(DataFrame.union, entries), reduce(DataFrame.union, estimates)


def _select_frequent_ngrams(ngrams: DataFrame, limit: int) -> DataFrame:
    """Return summed weights for at most `limit` frequent n-grams, choosing the cutoff from a log-count histogram."""
    bucket = F.floor(8 * F.log2("uses")).alias("level")
    buckets, bucket_sizes = np.reshape(
        sorted(ngrams.groupBy(bucket).count().collect(), reverse=True), (-1, 2)
    ).T
    cutoff = buckets[np.cumsum(bucket_sizes) > limit].max(initial=-1)
    weight = f"float(ln(probability / {_UNIFORM_PROBABILITY}D)) AS weight"
    return ngrams.filter(bucket > int(cutoff)).selectExpr(
        "salt", "kind", "gram", weight
    )


def _ngram_suffix(size: int) -> Column:
    return F.col("gram").bitwiseAND((1 << 8 * size) - 1)


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate discounts for counts of 1, 2 and 3+ per language and order, using fixed values if any is invalid."""
    count_aggs = (F.expr(f"count_if(n = {count}) AS n{count}") for count in range(1, 5))
    estimates = ", ".join(
        f"{k} - try_divide({k + 1}D * n1 * n{k + 1}, (n1 + 2D * n2) * n{k})"
        for k in (1, 2, 3)
    )
    fallback = ", ".join(f"{discount}D" for discount in _FALLBACK_DISCOUNTS)
    discounts = f"if(forall(estimates, amount -> amount > 0), estimates, array({fallback})) AS discounts"
    counts_of_counts = counts.groupBy("salt", "size").agg(*count_aggs)
    return counts_of_counts.selectExpr(
        "*", f"array({estimates}) AS estimates"
    ).selectExpr("salt", "size", discounts)


def _build_sorted_shards(entries: DataFrame) -> DataFrame:
    def hash_entries(batch: pa.RecordBatch) -> Iterator[list]:
        salts, kinds, ngrams = (
            batch[name].to_numpy().astype(np.uint64)
            for name in ("salt", "kind", "gram")
        )
        yield [_hash_entries(salts, kinds, ngrams).view(np.int64), batch["weight"]]

    def pack_shard(shard: pa.Table) -> pa.Table:
        hashes = shard["hash"].to_numpy().view(np.uint64)
        sort_indices = np.argsort(hashes)
        arrays = {
            "hashes": [hashes[sort_indices].tobytes()],
            "weights": [shard["weight"].to_numpy()[sort_indices].tobytes()],
        }
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "n_shards": [n_shards],
                "entries": [len(sort_indices)],
                **arrays,
            }
        )

    hashed = store(map_batches(entries, hash_entries, "hash long, weight float"))
    n_shards = max(1, math.ceil(hashed.count() / _SHARD_ENTRIES))
    shards = hashed.withColumn("shard", _shard_id("hash", n_shards)).groupBy("shard")
    return shards.applyInArrow(
        pack_shard,
        "shard long, n_shards long, entries long, hashes binary, weights binary",
    )


def _shard_id(name: str, n_shards: int) -> Column:
    return F.expr(f"({name} >>> 33) * {n_shards} >> 31")


def _unpack_shard(hashes: bytes, weights: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(hashes, np.uint64), np.frombuffer(weights, np.float32)


def _salt(language: str | None) -> int:
    return int.from_bytes(hashlib.sha1(repr(language).encode()).digest()[:8]) >> 1


def _hash_entries(
    salts: np.ndarray | int, kinds: np.ndarray | int, ngrams: np.ndarray
) -> np.ndarray:
    return mix((ngrams | ((kinds & 0xFF) << 56)) ^ salts)


def _look_up(
    hashes: np.ndarray, weights: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Return the weight of each query hash, or NaN if missing. Queries are sorted for CPU cache locality."""
    result = np.full(len(queries), np.nan)
    sort_indices = np.argsort(queries)
    if len(hashes):
        positions = np.minimum(
            np.searchsorted(hashes, queries[sort_indices]), len(hashes) - 1
        )
        result[sort_indices] = np.where(
            hashes[positions] == queries[sort_indices], weights[positions], np.nan
        )
    return result


def _iter_sorted_ngrams(block: TextBlock, order: int) -> Iterator[np.ndarray]:
    """Yield the block's n-grams as sorted chunks of keys: n-gram in the high bits, text index in the low bits."""
    bounds = block.bounds.tolist()
    start_padding = _START * (order - 1)
    padded = b"".join(
        start_padding + block.data[start:end] + _END
        for start, end in zip(bounds, bounds[1:])
    )
    windows = uint64_windows(padded, ">")
    padded_bounds = counts_to_offsets(np.diff(block.bounds) + order)
    boundary_indices = concat_ranges(
        padded_bounds[1:] - order + 1, np.full(block.size, order - 1)
    )
    for start in range(0, len(padded), 2 * _BLOCK_BYTES):
        end = min(start + 2 * _BLOCK_BYTES, len(padded))
        keys = windows[start:end] >> (64 - 8 * order)
        keys <<= _TEXT_INDEX_BITS
        keys |= np.repeat(
            np.arange(block.size, dtype=np.uint32),
            np.diff(np.clip(padded_bounds, start, end)),
        )
        # Drop windows that cross a text boundary by sorting them to the end and truncating.
        invalid_indices = (
            boundary_indices[(boundary_indices >= start) & (boundary_indices < end)]
            - start
        )
        keys[invalid_indices] = np.iinfo(np.uint64).max
        keys.sort()
        yield keys[: len(keys) - len(invalid_indices)]


def _count_ngrams(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[list]:
    """Pre-aggregate n-gram counts within a partition, flushing when the buffer is full and at the end."""
    buffer: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def flush() -> Iterator[list]:
        while buffer:
            salt, (ngrams, counts) = buffer.popitem()
            yield [np.full(len(ngrams), salt), ngrams.view(np.int64), counts]

    for batch in batches:
        for salt, _, keys in _iter_ngram_chunks(batch, order):
            keys >>= _TEXT_INDEX_BITS
            run_starts, counts = find_equal_runs(keys)
            buffer[salt] = _merge_ngram_counts(
                keys[run_starts], counts, *buffer.get(salt, (keys[:0], counts[:0]))
            )
            if sum(len(ngrams) for ngrams, _ in buffer.values()) > _MAX_BUFFERED_NGRAMS:
                yield from flush()
    yield from flush()


def _merge_ngram_counts(
    ngrams: np.ndarray,
    counts: np.ndarray,
    other_ngrams: np.ndarray,
    other_counts: np.ndarray,
) -> tuple:
    ngrams = np.concatenate([ngrams, other_ngrams])
    counts = np.concatenate([counts, other_counts])
    sort_indices = np.argsort(ngrams, kind="stable")
    run_starts, _ = find_equal_runs(ngrams[sort_indices])
    return ngrams[sort_indices[run_starts]], np.add.reduceat(
        counts[sort_indices], run_starts
    )


def _iter_ngram_chunks(
    batch: pa.RecordBatch, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (language salt, row indices in the batch, keys) for each chunk from `_iter_sorted_ngrams`."""
    for language, row_indices in iter_label_groups(batch["lang"]):
        for rows, block in iter_text_blocks(
            batch["text"].take(row_indices), _BLOCK_BYTES
        ):
            for keys in _iter_sorted_ngrams(block, order):
                yield _salt(language), row_indices[rows], keys


def _score_texts(
    batch: pa.RecordBatch, common: Broadcast, order: int, n_shards: int
) -> Iterator[list]:
    """Yield partial scores per text from `common`, plus one row of lookup requests per block and shard for the rest."""
    for salt, row_indices, keys in _iter_ngram_chunks(batch, order):
        row_ids = batch["row"].to_numpy()[row_indices]
        sums, requests = _score_ngram_chunk(row_ids, salt, keys, common.value, order)
        yield [row_ids, sums, *[pa.nulls(len(row_ids))] * 2]
        shard_ids = (requests["hash"] >> 33) * n_shards >> 31
        sort_indices = np.argsort(shard_ids, kind="stable")
        run_starts, _ = find_equal_runs(shard_ids[sort_indices])
        packed = [
            part.tobytes() for part in np.split(requests[sort_indices], run_starts)[1:]
        ]
        yield [
            np.full(len(packed), row_ids[0]),
            pa.nulls(len(packed)),
            shard_ids[sort_indices[run_starts]].view(np.int64),
            packed,
        ]


def _score_ngram_chunk(
    row_ids: np.ndarray, salt: int, keys: np.ndarray, common: tuple, order: int
) -> tuple:
    run_starts, counts = find_equal_runs(keys >> _TEXT_INDEX_BITS)
    weights = np.full(len(run_starts), math.log(_UNIFORM_PROBABILITY))
    unmatched = np.arange(len(run_starts))
    requests = []
    for size in range(order, 0, -1):
        suffix_mask = (1 << 8 * size) - 1
        common_weights = _look_up(
            *common,
            _hash_entries(
                salt,
                size,
                keys[run_starts[unmatched]] >> _TEXT_INDEX_BITS & suffix_mask,
            ),
        )
        weights[unmatched] += np.nan_to_num(common_weights)
        unmatched = unmatched[np.isnan(common_weights)]
        unmatched_keys = keys[concat_ranges(run_starts[unmatched], counts[unmatched])]
        key_starts, key_counts = find_equal_runs(unmatched_keys)
        ngrams, text_indices = np.divmod(
            unmatched_keys[key_starts], np.uint64(1 << _TEXT_INDEX_BITS)
        )
        for kind, entry in (
            (size, ngrams & suffix_mask),
            (-size, (ngrams & suffix_mask) >> 8),
        ):
            requests.append(
                np.rec.fromarrays(
                    [
                        _hash_entries(salt, kind, entry),
                        row_ids[text_indices],
                        key_counts,
                    ],
                    _REQUEST_DTYPE,
                )
            )
    keys &= (1 << _TEXT_INDEX_BITS) - 1
    return np.bincount(
        keys.view(np.int64), np.repeat(weights, counts), len(row_ids)
    ), np.concatenate(requests)


def _lookup_shard_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Look up the requested weights. Each shard sorts before its requests, so a task holds one shard at a time."""
    shard_cache = {}
    for batch in batches:
        block_ids, responses = [], []
        for row in batch.to_pylist():
            if row["block"] is None:
                shard_cache = {
                    row["shard"]: _unpack_shard(row["hashes"], row["weights"])
                }
            elif row["shard"] in shard_cache:
                requests = np.frombuffer(row["requests"], _REQUEST_DTYPE)
                weights = (
                    _look_up(*shard_cache[row["shard"]], requests["hash"])
                    * requests["uses"]
                )
                block_ids.append(row["block"])
                responses.append(
                    np.rec.fromarrays(
                        _sum_weights_by_row(requests["row"], weights), _RESPONSE_DTYPE
                    ).tobytes()
                )
        yield [block_ids, responses]


def _aggregate_responses(batch: pa.RecordBatch) -> Iterator[list]:
    responses = np.frombuffer(b"".join(batch["answers"].to_pylist()), _RESPONSE_DTYPE)
    yield _sum_weights_by_row(responses["row"], responses["weight"])


def _sum_weights_by_row(row_ids: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    unique_ids, inverse = np.unique(row_ids, return_inverse=True)
    return [unique_ids, np.bincount(inverse, np.nan_to_num(weights))]
