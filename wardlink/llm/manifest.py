"""Merkle manifests: a root digest for a whole dataset and a short inclusion proof for each row.

Rows are hashed into leaves, with one tree per group, and the group subroots form the leaves of a top-level tree.
Trees stay distributed. Leaves are indexed by a range sort and split into aligned blocks; each block is hashed to
its root in one task, and those roots form the next tier's blocks. Proofs are then propagated down the tiers, so
each block has the sibling digests on its path to the root and any row can be verified within its block's task.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.llm.frames import store
from wardlink.llm.midstates import Slot, Subtree, fold
from wardlink.operators.ordered import ordered_groups_with_tiebreaker, sum_before
from wardlink.sources import storage
from wardlink.sources.tables import table_path, write_table

_PROOF_TYPE = pa.struct(
    {
        "slots": pa.list_(pa.int32()),
        "siblings": pa.list_(pa.string()),
        "folded_root": pa.string(),
    }
)
_BLOCK_KEYS = ["tree", "block"]
# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class MerkleTreeLayout:
    """Tree configuration: the `fields` hashed into each leaf, the sort `key` within each `group`, and the arity.

    `block_nodes` limits the number of nodes a task holds at once. It does not affect any digest.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    group: str = "lang"
    arity: int = 2
    block_nodes: int = 1024

    def __post_init__(self):
        if not 2 <= self.arity <= self.block_nodes:
            raise ValueError(
                f"The arity must be from 2 to {self.block_nodes}, not {self.arity}."
            )

    @property
    def span(self) -> int:
        """The number of nodes in a full block: the largest power of the arity not exceeding `block_nodes`."""
        return self.arity ** (self.levels_over(self.block_nodes + 1) - 1)

    def levels_over(self, num_nodes: int) -> int:
        """Return the number of parent levels needed to reduce `num_nodes` nodes to a single root."""
        return (
            0 if num_nodes <= 1 else 1 + self.levels_over(-(-num_nodes // self.arity))
        )

    def subtree(self, nodes: Sequence[str], width: int) -> Subtree:
        """Build a block's subtree in a tier of `width` nodes. A partial last block has the same height as the others."""
        return Subtree(nodes, self.arity, self.levels_over(min(width, self.span)))


def leaf_hash(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of the fields, each encoded as `<byte length>:<text>`, or as `-` if null."""
    values = (_quoted_col(name).cast("string") for name in fields)
    encoded = (
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in values
    )
    return F.sha2(F.concat(*encoded), 256)


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle `root`, its `leaves`, and the inclusion proof for each block of leaves (`paths`)."""

    layout: MerkleTreeLayout
    root: str | None
    leaves: DataFrame
    paths: DataFrame

    @classmethod
    def build(
        cls, df: DataFrame, layout: MerkleTreeLayout = MerkleTreeLayout()
    ) -> Manifest:
        """Build the manifest for a table. The input is read once, and only digests are shuffled.

        Null, empty and very long values are hashed normally; long values need twice their size in memory. Null
        groups and keys sort first, and ties on both are broken by leaf hash. Duplicate rows each get their own
        leaf. Other columns are ignored. The root of an empty table is None.
        """
        tree_id = F.coalesce(
            F.concat(F.lit("="), _quoted_col(layout.group).cast("string")), F.lit("")
        )
        hashed = store(df.select(tree_id.alias("tree"), *_key_and_leaf(layout)))
        leaves = _add_node_positions(hashed, "key", "node")
        group_tiers = _build_tree_tiers(leaves, layout)
        subroots = _add_node_positions(
            group_tiers[-1].selectExpr("'' AS tree", "tree AS key", "node"), "key"
        )
        top_tiers = _build_tree_tiers(subroots, layout)

        paths = top_tiers[-1].selectExpr(
            *_BLOCK_KEYS,
            "CAST(array() AS array<int>) slots",
            "array_repeat('', 0) siblings",
        )
        for tier in reversed(top_tiers):
            paths = _descend(tier, paths, layout)
        paths = paths.join(
            subroots.withColumnRenamed("position", "block"), _BLOCK_KEYS
        ).selectExpr(
            "key AS tree", "0L AS block", "slots", "siblings", "node AS subroot"
        )
        for tier in reversed(group_tiers[1:]):
            paths = _descend(tier, paths, layout)
        root_row = top_tiers[-1].select("node").first()
        return cls(layout, root_row and root_row.node, leaves, store(paths))

    def save(self, directory: str) -> None:
        """Write the manifest to `directory` as two Parquet tables, followed by a JSON header containing the root."""
        for name in ("leaves", "paths"):
            write_table(getattr(self, name), directory, name)
        header = json.dumps({"root": self.root, "layout": asdict(self.layout)})
        storage.write_line(
            self.leaves.sparkSession, storage.join(directory, "manifest.json"), header
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Manifest:
        """Load a manifest written by `save`."""
        header = storage.read_json(spark, storage.join(directory, "manifest.json"))
        if header is None:
            raise FileNotFoundError(f"{directory} holds no complete manifest.")
        tables = (
            spark.read.parquet(storage.literal(table_path(directory, name)))
            for name in ("leaves", "paths")
        )
        return cls(MerkleTreeLayout(**header["layout"]), header["root"], *tables)

    def subroots(self) -> DataFrame:
        """Return each `group` (as a string) and its `subroot`. Compare these across manifests to find changed groups."""
        return self.paths.filter("block = 0").selectExpr(
            "substr(nullif(tree, ''), 2) AS group", "subroot"
        )

    def audit(self, df: DataFrame) -> DataFrame:
        """Verify a copy of the table by hashing each row and recomputing the root from its recorded proof.

        Returns the row's `key`, its recorded `leaf`, `subroot` and `root`, its proof (per level, the child index in
        `slots` and the concatenated sibling digests in `siblings`), the recomputed `folded_root`, a `verified` flag,
        and a `status`: 'intact', 'changed', 'missing' (only in the manifest, so no root is recomputed) or 'added'
        (only in the input).

        Rows are matched to recorded leaves by hash first, then to the remaining leaves by key. Matching is one-to-one,
        so extra duplicates count as added, and a changed row never affects other rows with a null or duplicate key.
        """
        block_size = self.layout.span
        pairs = _match_leaves(self.leaves, df.select(*_key_and_leaf(self.layout)))
        members = F.expr(
            "sort_array(collect_list(struct(recorded.position, key, recorded.node, given))) AS members"
        )
        blocks = (
            pairs.filter("recorded IS NOT NULL")
            .groupBy(
                "recorded.tree",
                F.expr(f"recorded.position DIV {block_size} AS block"),
                "recorded.width",
            )
            .agg(members)
            .join(self.paths, _BLOCK_KEYS)
            .withColumn(
                "proofs",
                _build_proofs(
                    F.col("members.node"), F.col("members.given"), self.layout
                ),
            )
        )
        leaf_proofs = blocks.selectExpr(
            "subroot", "inline(arrays_zip(members, proofs))"
        ).selectExpr("members.key", "members.node AS leaf", "subroot", "proofs.*")
        status_expr = """CASE WHEN leaf IS NULL THEN 'added' WHEN folded_root IS NULL THEN 'missing'
                         WHEN folded_root = root THEN 'intact' ELSE 'changed' END AS status"""
        return (
            leaf_proofs.unionByName(
                pairs.filter("recorded IS NULL").select("key"), allowMissingColumns=True
            )
            .withColumn("root", F.lit(self.root).cast("string"))
            .selectExpr(
                "key", "leaf", "subroot", "root", *_PROOF_TYPE.names, status_expr
            )
            .withColumn("verified", F.col("status") == "intact")
        )


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _key_and_leaf(layout: MerkleTreeLayout) -> tuple[Column, Column]:
    return _quoted_col(layout.key).alias("key"), leaf_hash(layout.fields).alias("node")


def _add_node_positions(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each node's `position` in its tree and the tree's `width`. Large trees are sorted across partitions."""
    sorted_nodes = nodes.repartitionByRange(
        "tree", *order, F.spark_partition_id()
    ).sortWithinPartitions("tree", *order)
    ranked = store(sorted_nodes.withColumn("rank", F.monotonically_increasing_id()))
    ranked = ranked.withColumn("task", F.shiftright("rank", _ROW_BITS))
    partition_stats = ranked.groupBy("tree", "task").agg(
        F.count("*").alias("size"), F.max("rank").alias("last")
    )
    partition_stats = partition_stats.selectExpr(
        "tree",
        "task",
        "sum(size) OVER (PARTITION BY tree ORDER BY task) - 1 - last AS shift",
        "sum(size) OVER (PARTITION BY tree) AS width",
    )
    return ranked.join(store(partition_stats), ["tree", "task"]).selectExpr(
        *nodes.columns, "rank + shift AS position", "width"
    )


def _build_tree_tiers(nodes: DataFrame, layout: MerkleTreeLayout) -> list[DataFrame]:
    """Build tiers over indexed nodes until each tree has one block. Each block holds its `nodes` and its root, `node`."""

    @F.arrow_udf("string")
    def compute_block_roots(blocks: pa.Array, widths: pa.Array) -> pa.Array:
        subtrees = map(layout.subtree, blocks.to_pylist(), widths.to_pylist())
        return pa.array([subtree.top for subtree in subtrees], pa.string())

    tiers = []
    block_size = layout.span
    max_width = nodes.select(F.max("width")).first()[0] or 0
    while not tiers or block_size ** len(tiers) < max_width:
        sorted_nodes = F.expr(
            "sort_array(collect_list(struct(position, node))).node AS nodes"
        )
        blocks = nodes.groupBy(
            "tree", F.expr(f"position DIV {block_size} AS block"), "width"
        ).agg(sorted_nodes)
        tiers.append(
            store(blocks.withColumn("node", compute_block_roots("nodes", "width")))
        )
        nodes = tiers[-1].selectExpr(
            "tree",
            "block AS position",
            f"(width + {block_size - 1}) DIV {block_size} AS width",
            "node",
        )
    return tiers


def _descend(tier: DataFrame, paths: DataFrame, layout: MerkleTreeLayout) -> DataFrame:
    """Extend the proofs of a tier's blocks to its nodes, which correspond to the blocks of the tier below."""
    passthrough_cols = [
        name for name in paths.columns if name not in ("block", "slots", "siblings")
    ]
    proofs = F.posexplode(_build_proofs(F.col("nodes"), F.col("nodes"), layout)).alias(
        "place", "proof"
    )
    return (
        tier.join(paths, _BLOCK_KEYS)
        .select(*passthrough_cols, "block", proofs)
        .selectExpr(
            *passthrough_cols,
            f"block * {layout.span} + place AS block",
            "proof.slots",
            "proof.siblings",
        )
    )


def _build_proofs(
    nodes: Column, replacements: Column, layout: MerkleTreeLayout
) -> Column:
    """Return the full proof for each node in a block, and the root recomputed from its replacement digest."""

    def build_block_proofs(block: dict) -> pa.Array:
        ancestor_path = map(Slot.among, block["siblings"], block["slots"])
        proofs = [
            (
                [slot.number for slot in path],
                [slot.siblings for slot in path],
                digest and fold(digest, path),
            )
            for path, digest in zip(
                layout.subtree(block["nodes"], block["width"]).paths(ancestor_path),
                block["replacements"],
            )
        ]
        return pa.array([proofs], pa.list_(_PROOF_TYPE))

    @F.arrow_udf(
        "array<struct<slots: array<int>, siblings: array<string>, folded_root: string>>"
    )
    def build_batch_proofs(blocks: pa.Array) -> pa.Array:
        return pa.concat_arrays([build_block_proofs(block.as_py()) for block in blocks])

    return build_batch_proofs(
        F.struct(
            nodes.alias("nodes"),
            replacements.alias("replacements"),
            "width",
            "slots",
            "siblings",
        )
    )


def _match_leaves(recorded_leaves: DataFrame, input_leaves: DataFrame) -> DataFrame:
    """Match `recorded` and `given` leaves one-to-one, by hash and then by `key`. Either side is null if unmatched."""

    def match_on(entries: DataFrame, key_expr: str) -> DataFrame:
        keyed = entries.selectExpr(
            "*", f"{key_expr} AS mark", "recorded IS NULL AS side"
        )
        ranked = (
            ordered_groups_with_tiebreaker(
                keyed, ["mark", "side"], ["recorded", "given"]
            )
            .scan(turn=sum_before("1"))
            .rows
        )
        merged = ranked.groupBy("mark", "turn").agg(
            *(F.max(name).alias(name) for name in entries.columns)
        )
        return store(merged.select(*entries.columns))

    entries = recorded_leaves.selectExpr(
        "key", "struct(tree, position, width, node) AS recorded"
    )
    entries = entries.unionByName(
        input_leaves.withColumnRenamed("node", "given"), allowMissingColumns=True
    )
    paired_by_hash = match_on(entries, "coalesce(recorded.node, given)")
    unmatched = paired_by_hash.filter("recorded IS NULL OR given IS NULL")
    return paired_by_hash.filter("recorded.node = given").union(
        match_on(unmatched, "to_json(struct(key))")
    )
