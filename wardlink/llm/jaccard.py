"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering (Wang, Li and Feng, 2012).

Shingles are ordered globally by ascending document frequency. If two sets must share `o` shingles, then their first
`size - o + m` shingles share at least `m`, for any `m` up to `o`. A larger `m` means a longer prefix to
join but fewer candidates to verify, so `m` is chosen per document to minimize the estimated cost.

Identical shingle sets are deduplicated before the join. Shingles that occur in exactly the same documents, such as
those in a shared passage or around a filled-in template field, are grouped into a *bundle*. The bundle is the join
key, and a match on it counts once for each of its shingles.

For clustering, each document is first compared with the most representative document (hub) among its prefix bundles.
A second pass joins only the pairs that are still in different components. This avoids enumerating all pairs in a
large group of near duplicates without losing connectivity. Documents that share a template but fall below the
threshold are still compared; a tiled join distributes those pairs across all tasks.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlink.llm.arrays import (
    TextBlock,
    to_list_array,
    counts_to_offsets,
    sum_by_group,
    mix,
    concat_ranges,
    iter_text_blocks,
    hash_windows,
)
from wardlink.llm.components import find_connected_components, relabel_nodes
from wardlink.llm.frames import (
    KeyedRows,
    map_batches,
    store,
    materialize_result,
    text_bytes,
)
from wardlink.llm.sieve import prefiltered_join
from wardlink.operators.skew import spread_join
from wardlink.operators.tiles import tiled_join

# The initial filter has no document frequencies, so it requires one extra match per this many shingles.
_SHINGLES_PER_SCREEN_MATCH = 10
# Approximate per-shingle cost of verifying a pair, relative to joining one prefix entry.
_VERIFY_COST = 0.25
_SIGNATURE_COLUMNS = [f"signature_{word}" for word in range(4)]


def cluster_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the minimum `doc_id` in the connected component; see `JaccardJoin`.

    Existing columns with these names are replaced. `component_id` is null only if every id in the component is null.
    """
    join = JaccardJoin(docs, threshold, shingle_words)
    clusters = materialize_result(docs.sparkSession, join.classes)
    return join.rows.attach(
        clusters,
        lambda match: {"n_shingles": match["size"], "component_id": match["first_id"]},
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Deduplicate documents, keeping the row with the minimum `doc_id` in each cluster; see `JaccardJoin`."""
    join = JaccardJoin(docs, threshold, shingle_words)
    return join.rows.without(lambda: join.classes().filter("row != first_row"))


class JaccardJoin:
    """Self-join that matches documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words yields
    one shingle; a null or blank text yields none and never matches. Each row is a separate document regardless of
    `doc_id`, so duplicate rows match each other. Empty input gives empty output. `max_matches` caps the per-document
    `m` and does not affect the result. All shingles of a text, however long, are stored in one row at 8 bytes each.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        shingle_words: int = 5,
        max_matches: int = 8,
    ):
        if not 0 < threshold <= 1 or shingle_words < 1 or max_matches < 1:
            raise ValueError(
                "threshold must be in (0, 1]; shingle_words and max_matches must be positive."
            )
        self.rows = KeyedRows.of(docs, "doc_id")
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._shingle_words = shingle_words
        self._max_matches = max_matches

    def classes(self) -> DataFrame:
        """Return each `row` with its `size` and the `first_id` and `first_row` of its cluster."""
        hub_components = find_connected_components(
            self._verified(self._pairs_with_hubs())
        )
        cross_edges = self._verified(
            self._pairs_across(relabel_nodes(self._prefixes, "label", hub_components))
        )
        merged_components = find_connected_components(
            store(
                relabel_nodes(
                    relabel_nodes(cross_edges, "a", hub_components),
                    "b",
                    hub_components,
                    like=cross_edges,
                ).distinct()
            )
        )

        members = self._members.withColumnRenamed("standing_for", "label")
        members = store(
            relabel_nodes(
                relabel_nodes(members, "label", hub_components),
                "label",
                merged_components,
            )
        )
        min_member = F.expr("min(struct(id IS NULL, id, row)) AS least")
        representatives = (
            members.groupBy("label")
            .agg(min_member, F.count("*").alias("members"))
            .filter("members > 1")
        )
        representatives = store(
            representatives.selectExpr(
                "label", "least.id AS least_id", "least.row AS least_row"
            )
        )
        return spread_join(members, representatives, ["label"], "left").selectExpr(
            "row",
            "size",
            "coalesce(least_id, id) AS first_id",
            "coalesce(least_row, row) AS first_row",
        )

    def membership(self) -> DataFrame:
        """Return each `doc_id` with `n_shingles` and a `set_id` shared by documents with identical shingle sets."""
        return self._members.selectExpr(
            "id AS doc_id", "size AS n_shingles", "standing_for AS set_id"
        )

    def links(self) -> DataFrame:
        """Return every matching pair of distinct sets, `set_a` < `set_b`, with its `similarity`.

        Unlike `classes`, both the cost and the output are quadratic in the size of a near-duplicate group.
        """
        return self._verified(self._pairs_across(self._prefixes)).toDF(
            "set_a", "set_b", "similarity"
        )

    @cached_property
    def _members(self) -> DataFrame:
        return materialize_result(self.rows.frame.sparkSession, self._screen)

    def _screen(self) -> DataFrame:
        """Return each row with its set's representative row (`standing_for`) and a candidate flag (`is_hopeful`).

        A set is a candidate if enough shingles in its hash-ordered prefix occur in other prefixes. Few sets qualify.
        """
        compute_sketches = partial(
            _compute_sketches, width=self._shingle_words, threshold=self._threshold
        )
        schema = "row long, size long, digest_a long, digest_b long, allowed long, prefix array<long>"
        sketches = store(
            map_batches(self.rows.select(text=text_bytes()), compute_sketches, schema)
        )

        digest_cols = ["size", "digest_a", "digest_b"]
        rows = sketches.drop("prefix")
        sets = (
            rows.filter("size > 0")
            .groupBy(*digest_cols)
            .agg(F.min("row").alias("first"), F.count("*").alias("copies"))
        )
        duplicates = spread_join(
            rows, store(sets.filter("copies > 1")), digest_cols, where="row != first"
        )
        duplicates = store(duplicates.select("row", "first"))

        deduplicated = prefiltered_join(sketches, duplicates.select("row"), "left_anti")
        entries = deduplicated.selectExpr("row", "explode(prefix) AS shingle")
        frequencies = entries.groupBy("shingle").agg(
            F.min("row").alias("row"), F.count("*").alias("holders")
        )
        unshared_counts = (
            frequencies.filter("holders = 1")
            .groupBy("row")
            .agg(F.count("*").alias("private"))
        )
        is_candidate = "first IS NULL AND coalesce(private, 0) <= allowed AS is_hopeful"
        return (
            rows.join(self.rows.select(id=F.col("doc_id")), "row")
            .join(duplicates, "row", "left")
            .join(unshared_counts, "row", "left")
            .selectExpr(
                "row",
                "id",
                "size",
                "coalesce(first, row) AS standing_for",
                is_candidate,
            )
        )

    @cached_property
    def _sets(self) -> DataFrame:
        """Full shingle sets of the candidate rows."""
        candidates = store(self._members.filter("is_hopeful").select("row"))
        texts = prefiltered_join(
            self.rows.select(text=text_bytes()), candidates, "left_semi"
        )
        extract_shingles = partial(_extract_shingles, width=self._shingle_words)
        return store(
            map_batches(
                texts, extract_shingles, "row long, size long, shingles array<long>"
            )
        )

    @cached_property
    def _prefixes(self) -> DataFrame:
        """Required `matches` and `prefix` bundles per set. Unshared (`private`) shingles sort before the bundles.

        The bitmap signature toggles one bit per shared shingle. A low `rarity` indicates a representative set.
        """
        entries = self._sets.selectExpr("row", "size", "explode(shingles) AS shingle")
        shingle_aggs = F.count("*").alias("holders"), F.bit_xor(
            F.xxhash64("row")
        ).alias("bundle")
        frequencies = store(
            entries.groupBy("shingle").agg(*shingle_aggs).filter("holders > 1")
        )
        signature_aggs = (
            F.expr(
                f"bit_xor(if(shingle >> 6 & 3 = {word}, shiftleft(1L, int(shingle & 63)), 0L)) AS {name}"
            )
            for word, name in enumerate(_SIGNATURE_COLUMNS)
        )
        ranked = F.expr("sort_array(collect_list(struct(holders, bundle))) AS ranked")
        sets = (
            spread_join(entries, frequencies, ["shingle"])
            .repartition("row")
            .groupBy("row", "size")
        )
        return store(
            sets.agg(
                ranked, F.expr("sum(1000000 div holders) AS rarity"), *signature_aggs
            )
            .withColumns(
                {
                    "private": F.expr("size - size(ranked)"),
                    "overlap": F.expr(_ceil_fraction("size", self._threshold)),
                }
            )
            .withColumn("spare", F.expr("int(size - overlap - private)"))
            .filter("spare >= 0")
            .withColumn(
                "spare_cost",
                F.expr(_count_candidate_matches("slice(ranked, 1, spare)")),
            )
            .withColumn("matches", self._cheapest_matches())
            .withColumn("prefix", F.expr("slice(ranked.bundle, 1, spare + matches)"))
            .transform(_group_prefix_by_bundle)
            .selectExpr(
                "row",
                "row AS label",
                "size",
                "private",
                "matches",
                "(rarity + 1000000 * private) div size AS rarity",
                "prefix",
                *_SIGNATURE_COLUMNS,
            )
        )

    def _cheapest_matches(self) -> Column:
        """Choose the lowest-cost `m`. A prefix matching `n` entries of other sets yields at most `n / m` candidates."""
        match_count = (
            f"(spare_cost + {_count_candidate_matches('slice(ranked, spare + 1, m)')})"
        )
        cost_fn = f"m -> struct({match_count} * (1 + {_VERIFY_COST}D * size / m) AS cost, m AS matches)"
        return F.expr(
            f"array_min(transform(sequence(1, int(least({self._max_matches}, overlap))), {cost_fn})).matches"
        )

    def _pairs_with_hubs(self) -> DataFrame:
        """Pair each set with the most representative of its bundles' hubs that passes the prefix filter."""
        entries = _explode_prefixes(self._prefixes).select(
            "bundle", "rarity", "row", "size", "matches", "place", "weight"
        )
        hub = F.min(F.struct(*entries.columns[1:])).alias("hub")
        hubs = store(
            _alias_as_other(
                entries.groupBy("bundle").agg(hub).select("bundle", "hub.*")
            )
        )
        joined = spread_join(
            entries,
            hubs,
            ["bundle"],
            where=f"row != other_row AND {self._in_both_prefixes()}",
        )
        candidates = self._enough_matches(joined, "row", "other_row", "other_rarity")
        best_hub = F.expr("min(struct(other_rarity, other_row)).other_row AS b")
        return candidates.groupBy(F.col("row").alias("a")).agg(best_hub)

    def _pairs_across(self, prefixes: DataFrame) -> DataFrame:
        """Return all candidate pairs whose sets differ in `label`.

        Within a bundle, entries with the same label as its most representative set are never joined to each other.
        """
        entries = _explode_prefixes(prefixes)
        bundles = entries.groupBy("bundle").agg(
            F.expr("min(struct(rarity, label)).label AS main_label"),
            F.expr("min(label) != max(label) AS is_mixed"),
            F.expr("min(size) AS least_size"),
        )
        can_match = f"place < size - {self._overlap('size + least_size')} + matches"
        mixed_bundles = store(bundles.filter("is_mixed").drop("is_mixed"))
        entries = spread_join(
            entries,
            mixed_bundles,
            ["bundle"],
            where=can_match,
            like=_explode_prefixes(self._prefixes),
        )
        entries = entries.withColumn("is_stray", F.expr("label != main_label"))
        entries = store(entries.drop("main_label", "least_size", "rarity"))

        hamming_distance = " + ".join(
            f"bit_count({name} ^ other_{name})" for name in _SIGNATURE_COLUMNS
        )
        conditions = (
            "label != other_label AND (NOT is_stray OR row < other_row)",
            self._in_both_prefixes(),
            f"private + other_private + {hamming_distance} <= size + other_size - 2 * {self._overlap('size + other_size')}",
        )
        joined = tiled_join(
            entries,
            _alias_as_other(entries.filter("is_stray")),
            ["bundle"],
            where=" AND ".join(conditions),
        )
        pairs = joined.selectExpr(
            "*", "least(row, other_row) AS a", "greatest(row, other_row) AS b"
        )
        return self._enough_matches(pairs, "a", "b")

    def _enough_matches(self, joined: DataFrame, *pair_cols: str) -> DataFrame:
        """Keep pairs whose prefix overlap is at least the smaller of their two required match counts."""
        prefix_overlap = f"sum(least(weight, other_weight, {self._room()}))"
        is_candidate = F.expr(
            f"{prefix_overlap} >= min(least(matches, other_matches)) AS is_candidate"
        )
        return (
            joined.groupBy(*pair_cols)
            .agg(is_candidate)
            .filter("is_candidate")
            .select(*pair_cols)
        )

    def _in_both_prefixes(self) -> str:
        return f"{self._overlap('size + other_size')} <= least(size, other_size) AND {self._room()} > 0"

    def _room(self) -> str:
        """Return SQL for the number of shingles left in both required prefixes, counting from a bundle's start."""
        remaining = "least(size - place, other_size - other_place)"
        return f"({remaining} - {self._overlap('size + other_size')} + least(matches, other_matches))"

    def _overlap(self, total_size_expr: str) -> str:
        """Return SQL for the minimum number of shingles two sets must share to reach the threshold."""
        return _ceil_fraction(total_size_expr, self._threshold / (1 + self._threshold))

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs (`a`, `b`) that reach the threshold, with their exact similarity."""
        pairs = joined = store(pairs)
        candidate_sets = prefiltered_join(
            self._sets, pairs.selectExpr("explode(array(a, b)) AS row"), "left_semi"
        )
        for side in "ab":
            sets = candidate_sets.selectExpr(
                f"row AS {side}", f"size AS {side}_size", f"shingles AS {side}_shingles"
            )
            joined = spread_join(joined, sets, [side], like=pairs)
        return store(
            joined.selectExpr(
                "*", "size(array_intersect(a_shingles, b_shingles)) AS shared"
            )
            .filter(f"shared >= {self._overlap('a_size + b_size')}")
            .selectExpr("a", "b", "shared / (a_size + b_size - shared) AS similarity")
        )


def _ceil_fraction(size_expr: str, fraction: Fraction) -> str:
    """Return SQL for `ceil(size_expr * fraction)` using integer arithmetic."""
    return f"((({size_expr}) * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator})"


def _count_candidate_matches(entries_expr: str) -> str:
    return f"aggregate({entries_expr}, 0L, (met, entry) -> met + entry.holders - 1)"


def _group_prefix_by_bundle(sets: DataFrame) -> DataFrame:
    """Run-length encode `prefix` from one bundle id per shingle to one entry per bundle."""
    starts = "filter(sequence(0, size(prefix)), i -> NOT get(prefix, i) <=> get(prefix, i - 1))"
    entry = "struct(prefix[start] AS bundle, private + start AS place, starts[i + 1] - start AS weight)"
    entries = f"transform(slice(starts, 1, size(starts) - 1), (start, i) -> {entry})"
    return sets.withColumn("starts", F.expr(starts)).withColumn(
        "prefix", F.expr(entries)
    )


def _explode_prefixes(prefixes: DataFrame) -> DataFrame:
    """Return one row per prefix `bundle`, with its offset in the full set (`place`) and shingle count (`weight`)."""
    return prefixes.selectExpr("*", "inline(prefix)").drop("prefix")


def _alias_as_other(entries: DataFrame) -> DataFrame:
    return entries.toDF(
        *(name if name == "bundle" else f"other_{name}" for name in entries.columns)
    )


def _build_shingle_sets(block: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the number of hashes per text."""
    block = TextBlock(block.data.lower(), block.bounds)
    words = block.words()
    offsets = counts_to_offsets(words.counts + width - 1)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = block.hashes(words)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = hash_windows(padded, width)[concat_ranges(offsets[:-1], counts)]
    bounds = counts_to_offsets(counts)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[bounds] = True
    unique_indices = np.flatnonzero(is_new[:-1])
    return shingles[unique_indices], np.diff(np.searchsorted(unique_indices, bounds))


def _compute_sketches(
    batch: pa.RecordBatch, width: int, threshold: Fraction
) -> Iterator[list]:
    for rows, block in iter_text_blocks(batch["text"]):
        shingles, sizes = _build_shingle_sets(block, width)
        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        prefix_lengths = np.minimum(
            sizes, sizes - min_overlap + 1 + sizes // _SHINGLES_PER_SCREEN_MATCH
        )
        yield [
            batch["row"][rows],
            sizes,
            sum_by_group(shingles, sizes).view(np.int64),
            sum_by_group(mix(shingles), sizes).view(np.int64),
            # Max unshared prefix shingles. The smallest matching set (size `min_overlap`) needs the fewest matches.
            prefix_lengths - 1 - min_overlap // _SHINGLES_PER_SCREEN_MATCH,
            to_list_array(
                shingles[
                    concat_ranges(counts_to_offsets(sizes)[:-1], prefix_lengths)
                ].view(np.int64),
                prefix_lengths,
            ),
        ]


def _extract_shingles(batch: pa.RecordBatch, width: int) -> Iterator[list]:
    for rows, block in iter_text_blocks(batch["text"]):
        shingles, sizes = _build_shingle_sets(block, width)
        yield [batch["row"][rows], sizes, to_list_array(shingles.view(np.int64), sizes)]
