"""Co-occurrence graphs of items in baskets, such as the diagnoses of an admission."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.operators.ordered import ordered_groups, sum_before
from wardlink.sources.scratch import checkpoint, materialize

# Only baskets up to this size are expanded into edges, which costs at most 32 updates per item.
MAX_PAIRED_ITEMS = 64

# Up to this many items, broadcast the ranks to avoid shuffling the edges.
_MAX_BROADCAST_ITEMS = 500_000
_STEPS_PER_CHECKPOINT = 5


class CoOccurrence:
    """Graph that connects items sharing a basket, with edges weighted by the number of shared baskets.

    Narrow baskets are aggregated into edges once, so later work scales with the vocabulary rather
    than the number of baskets. Wide baskets (more than `max_paired_items`) are kept as membership
    rows, and each method accounts for them exactly without enumerating all their pairs.

    `baskets` has a `basket` id and `items`, a sorted array without duplicates.
    """

    def __init__(self, baskets: DataFrame, max_paired_items: int = MAX_PAIRED_ITEMS):
        self.baskets = materialize(baskets)
        self._narrow = self.baskets.filter(f"size(items) <= {max_paired_items}")
        wide = self.baskets.filter(f"size(items) > {max_paired_items}")
        self._wide_members = (
            None
            if wide.isEmpty()
            else wide.selectExpr("basket", "explode(items) AS item")
        )

    @cached_property
    def items(self) -> DataFrame:
        """One row per `item`, with its basket count in `baskets`."""
        members = self.baskets.selectExpr("explode(items) AS item")
        return materialize(members.groupBy("item").agg(F.expr("count(*) AS baskets")))

    def edges(self, min_shared: int = 1, union_ratio: int | None = None) -> DataFrame:
        """Return pairs `a` < `b` that share at least `min_shared` baskets, with `a_baskets` and `b_baskets`.

        If `union_ratio` is set, also require a Jaccard similarity of at least 1 / `union_ratio`.
        """

        def build_threshold_predicate(shared: str, union: str) -> str:
            has_support = f"{shared} >= {min_shared}"
            return (
                has_support
                if union_ratio is None
                else f"{has_support} AND {union_ratio} * {shared} >= {union}"
            )

        pairs = _count_pairs(self._narrow)
        if self._wide_members is not None:
            pairs = self._add_wide_baskets(
                pairs, build_threshold_predicate("in_wide", "baskets")
            )
        return (
            pairs.filter(f"shared >= {min_shared}")
            .join(self.items.selectExpr("item AS a", "baskets AS a_baskets"), "a")
            .join(self.items.selectExpr("item AS b", "baskets AS b_baskets"), "b")
            .filter(
                build_threshold_predicate("shared", "a_baskets + b_baskets - shared")
            )
            .select("a", "b", "shared", "a_baskets", "b_baskets")
        )

    def page_rank(self, steps: int, damping: float) -> DataFrame:
        """Compute the degree, total edge weight and PageRank of each item that has neighbours."""
        strengths = materialize(
            self.baskets.filter("size(items) > 1")
            .selectExpr("explode(items) AS item", "size(items) - 1 AS others")
            .groupBy("item")
            .agg(F.sum("others").alias("strength"))
        )
        links = materialize(
            _count_pairs(self._narrow)
            .selectExpr("stack(2, a, b, b, a) AS (item, neighbour)", "shared")
            .join(strengths, "item")
            .selectExpr("item", "neighbour", "shared / strength AS share")
        )
        item_count = strengths.count()
        initial_rank = 1 / max(item_count, 1)
        next_rank = F.expr(
            f"{(1 - damping) * initial_rank!r}D + {damping!r}D * sum(inflow) AS rank"
        )
        ranks = strengths.selectExpr("item", f"{initial_rank!r}D AS rank")
        for step in range(1, steps + 1):
            if item_count <= _MAX_BROADCAST_ITEMS:
                ranks = F.broadcast(ranks)
            inflows = links.join(ranks, "item").selectExpr(
                "neighbour AS item", "rank * share AS inflow"
            )
            if self._wide_members is not None:
                # Each member receives the basket's total rank contribution minus its own.
                inflow_expr = "sum(rank / strength) OVER (PARTITION BY basket) - rank / strength AS inflow"
                members = self._wide_members.join(strengths, "item").join(ranks, "item")
                inflows = inflows.unionByName(members.selectExpr("item", inflow_expr))
            ranks = inflows.groupBy("item").agg(next_rank)
            if self._wide_members is not None or step % _STEPS_PER_CHECKPOINT == 0:
                ranks = checkpoint(ranks)
        return self._neighbour_counts(links).join(strengths, "item").join(ranks, "item")

    def _add_wide_baskets(
        self, pairs: DataFrame, wide_only_predicate: str
    ) -> DataFrame:
        """Add wide-basket counts to every pair that could reach the threshold.

        A pair absent from the narrow baskets must reach it on wide baskets alone, so both items must
        satisfy `wide_only_predicate`. All other candidate pairs are already known and only need a lookup.
        """
        wide_members = self._wide_members
        wide_counts = wide_members.groupBy("item").agg(F.expr("count(*) AS in_wide"))
        candidate_items = wide_counts.join(self.items, "item").filter(
            wide_only_predicate
        )
        pruned_baskets = (
            wide_members.join(candidate_items, "item", "left_semi")
            .groupBy("basket")
            .agg(F.sort_array(F.collect_list("item")).alias("items"))
        )
        wide_pairs = _count_pairs(pruned_baskets.select("items").distinct()).withColumn(
            "shared", F.lit(0)
        )
        total_shared = F.sum("shared").alias("shared")
        candidate_pairs = materialize(
            pairs.unionByName(wide_pairs).groupBy("a", "b").agg(total_shared)
        )
        wide_matches = (
            candidate_pairs.join(wide_members.withColumnRenamed("item", "a"), "a")
            .join(wide_members.withColumnRenamed("item", "b"), ["basket", "b"])
            .selectExpr("a", "b", "1 AS shared")
        )
        return (
            candidate_pairs.unionByName(wide_matches)
            .groupBy("a", "b")
            .agg(total_shared)
        )

    def _neighbour_counts(self, links: DataFrame) -> DataFrame:
        if self._wide_members is None:
            return links.groupBy("item").agg(F.expr("count(*) AS neighbour_count"))
        # Build one membership bitmap per wide basket and OR it with each member's own neighbour bitmap.
        ordered_items = ordered_groups(
            self.items.withColumn("whole", F.lit(0)), ["whole"], ["item"]
        )
        bit_positions = ordered_items.scan(number=sum_before("1")).rows.selectExpr(
            "item AS neighbour",
            "bitmap_bucket_number(number + 1) AS page",
            "bitmap_bit_position(number + 1) AS bit",
        )
        bitmap = F.expr("bitmap_construct_agg(bit) AS bitmap")
        wide_members = self._wide_members
        edge_bitmaps = (
            links.join(bit_positions, "neighbour").groupBy("item", "page").agg(bitmap)
        )
        member_bits = wide_members.withColumnRenamed("item", "neighbour").join(
            bit_positions, "neighbour"
        )
        basket_bitmaps = wide_members.join(
            member_bits.groupBy("basket", "page").agg(bitmap), "basket"
        )
        return (
            edge_bitmaps.selectExpr("item", "page", "bitmap", "0 AS itself")
            .unionByName(
                basket_bitmaps.selectExpr("item", "page", "bitmap", "1 AS itself")
            )
            .groupBy("item", "page")
            .agg(
                F.expr("bitmap_count(bitmap_or_agg(bitmap)) AS reached"),
                F.expr("max(itself) AS itself"),
            )
            .groupBy("item")
            .agg(F.expr("sum(reached) - max(itself) AS neighbour_count"))
        )


def _count_pairs(baskets: DataFrame) -> DataFrame:
    """Count the baskets shared by each item pair. Map-side aggregation means only distinct edges are shuffled."""
    return (
        baskets.filter("size(items) > 1")
        .selectExpr("items", "posexplode(items) AS (place, a)")
        .selectExpr("a", "explode(slice(items, place + 2, size(items))) AS b")
        .groupBy("a", "b")
        .agg(F.expr("count(*) AS shared"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `item` on an edge (`a`, `b`) with `component`, the smallest item in its connected component.

    Uses the large-star/small-star algorithm of Kiveris et al. (2014): edges are redirected to smaller
    items until every component is a star, in a number of iterations logarithmic in the component's size.
    """
    min_item_expr = "least(item, min(other) OVER (PARTITION BY item)) AS lowest"
    bidirectional_expr = "stack(2, item, other, other, item) AS (item, other)"
    parent_edges = checkpoint(
        edges.selectExpr("greatest(a, b) AS item", "least(a, b) AS other")
    )
    while not _is_star_forest(parent_edges):
        parent_edges = checkpoint(
            parent_edges.selectExpr(bidirectional_expr)
            .selectExpr("*", min_item_expr)
            .filter("other > item")
            .selectExpr("other AS item", "lowest AS other")
            .selectExpr("*", min_item_expr)
            .selectExpr("if(other = lowest, item, other) AS item", "lowest AS other")
            .distinct()
        )
    return parent_edges.selectExpr(
        "explode(array(item, other)) AS item", "other AS component"
    ).distinct()


def _is_star_forest(parent_edges: DataFrame) -> bool:
    """Return whether every item that points to a smaller item has degree one."""
    endpoints = parent_edges.selectExpr(
        "stack(2, item, true, other, false) AS (item, points_down)"
    )
    is_misplaced = F.expr("any(points_down) AND count(*) > 1 AS is_misplaced")
    return endpoints.groupBy("item").agg(is_misplaced).filter("is_misplaced").isEmpty()
