"""Connected components for skewed graphs, where one node may have a large share of the edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.llm.frames import store
from wardlink.operators.skew import spread_join


def find_connected_components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Return each `node` in the edge list (`a`, `b`) with its component's representative node as `label`.

    Each node is mapped to the highest-degree node among itself and its neighbours, and the contracted graph is
    processed recursively. A star collapses in one round; ties are broken by a new hash at each level, so a chain
    shrinks by a constant factor. Neighbours are only aggregated, never collected into a single task.
    """
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    degrees = store(directed_edges.groupBy("other").agg(F.count("*").alias("degree")))
    candidates = spread_join(directed_edges, degrees, ["other"]).unionByName(
        degrees.withColumn("node", F.col("other"))
    )
    best_label = F.expr(
        f"max(struct(degree, xxhash64(other, {level}), other)).other AS label"
    )
    labels = store(candidates.groupBy("node").agg(best_label))

    contracted_edges = relabel_nodes(
        relabel_nodes(edges, "a", labels), "b", labels, like=edges
    )
    remaining_edges = store(
        contracted_edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    return (
        labels
        if remaining_edges.isEmpty()
        else store(
            relabel_nodes(
                labels, "label", find_connected_components(remaining_edges, level + 1)
            )
        )
    )


def relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.selectExpr(f"node AS {column}", "label AS new_label")
    joined = spread_join(df, lookup, [column], "left", like=like)
    return joined.withColumn(column, F.coalesce("new_label", column)).drop("new_label")
