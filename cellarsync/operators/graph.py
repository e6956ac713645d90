"""Connected components of a graph given as a table of edges.

Every round, each node picks the neighbour (or itself) that comes first, in a random
order from the second round on, and all nodes merge into the node they picked.  A
constant share of the nodes disappears per round whatever the graph looks like,
so long chains and stars alike are done in a logarithmic number of rounds.
Picks are minima, which Spark combines before the shuffle; edges and picks are
written out first, so both sides of every join are shuffled and adaptive
execution can split a node that holds many edges.  No node's neighbours are ever
gathered, and nothing but one emptiness test per round reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarsync.session import discard, materialize


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of an edge; a component is named by its smallest node.

    Edges have no direction; repeated edges are harmless.  Edges with a null end are
    ignored.  An edge from a node to itself makes the node a component of its own.
    """
    edges = materialize(
        edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL").distinct(),
        "edges")
    picks: list[DataFrame] = []
    while not edges.isEmpty():
        order = len(picks)
        ends = edges.union(edges.select("b", "a")).union(edges.select("a", "a")).union(edges.select("b", "b"))
        # Stars around their smallest node, which many callers have, are done in the first round.
        at = F.xxhash64(F.col("b"), F.lit(order)) if order else F.col("b")
        first = F.min(F.struct(at.alias("at"), F.col("b").alias("pick")))
        picks.append(materialize(ends.groupBy("a").agg(first.alias("first")).select(
            F.col("a").alias("node"), F.col("first.pick").alias("pick")), "picks"))
        merged = (
            edges.join(picks[-1].select(F.col("node").alias("a"), F.col("pick").alias("x")), "a")
            .join(picks[-1].select(F.col("node").alias("b"), F.col("pick").alias("y")), "b")
            .where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        )
        last, edges = edges, materialize(merged.distinct(), "edges")
        discard(last)
    if not picks:
        return edges.select(F.col("a").alias("node"), F.col("a").alias("component"))
    roots = picks[-1].select("node", F.col("pick").alias("root"))
    for earlier in reversed(picks[:-1]):
        last, later = roots, roots.select(F.col("node").alias("pick"), "root")
        roots = materialize(earlier.join(later, "pick", "left").select(
            "node", F.coalesce("root", "pick").alias("root")), "roots")
        discard(last, earlier)
    names = materialize(roots.groupBy("root").agg(F.min("node").alias("component")), "names")
    return roots.join(names, "root").select("node", "component")
