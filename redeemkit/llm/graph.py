"""Connected components by repeated random contraction.

In every round each node joins the neighbour (or itself) with the smallest
random priority, and edges are redrawn between the joined nodes.  That removes
a constant share of the nodes per round, for chains as for stars, and only ever
groups with partial aggregation, so a node with very many edges is no hot spot.
Each round is written to the shared folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemkit.sources.staging import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a long, b long) -> (node, component), one row for each node of
    an edge between two different nodes; ``component`` is one of its nodes."""
    edges = materialize(_distinct(edges), "edges")
    labels = None
    turn = 0
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ranked = lambda node: F.struct(F.xxhash64(F.lit(turn), node).alias("p"), node.alias("to"))
        joined = materialize(
            both.groupBy(F.col("a").alias("node"))
            .agg(F.min(ranked(F.col("b"))).alias("near"))
            .select("node", F.least("near", ranked(F.col("node")))["to"].alias("to")),
            "contraction",
        )
        edges = materialize(
            _distinct(
                edges.join(joined.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
                .join(joined.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
                .select(F.col("x").alias("a"), F.col("y").alias("b"))
            ),
            "edges",
        )
        if labels is None:
            labels = joined.select("node", F.col("to").alias("component"))
        else:
            moved = joined.select(F.col("node").alias("component"), "to")
            labels = materialize(
                labels.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component")),
                "labels",
            )
        turn += 1
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels


def _distinct(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
