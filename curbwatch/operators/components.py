"""Connected components of an edge list, computed with DataFrame joins.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) turn every component into a
star around its smallest node in O(log^2 n) rounds, whatever its diameter: a
long chain does not need one round per link.  Each round is two aggregations
and a join; no node's neighbours are ever collected into one row.  Rounds are
checkpointed to the shared folder (once per round) so lineage stays short and
a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwatch.session import shared_dir

MAX_ROUNDS = 200


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour-or-self."""
    sym = _both_ways(edges)
    low = sym.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("low"))
    return (sym.filter(F.col("dst") > F.col("src")).join(low, "src")
               .select(F.col("dst").alias("src"), F.col("low").alias("dst")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    sym = _both_ways(edges).filter(F.col("dst") <= F.col("src"))
    low = sym.groupBy("src").agg(F.min("dst").alias("low"))
    linked = sym.join(low, "src")
    return (linked.select(F.col("dst").alias("src"), F.col("low").alias("dst"))
            .unionByName(low.select("src", F.col("low").alias("dst")))
            .filter(F.col("src") != F.col("dst")))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge runs from a node to its component's smallest node.

    Edges run from a larger node to a smaller one.  They form stars around each
    component's smallest node exactly when no node has two targets and no
    target is itself the source of an edge; one aggregation checks both.
    """
    ends = (edges.select(F.col("src").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("in"))
            .unionByName(edges.select(F.col("dst").alias("node"), F.lit(0).alias("out"),
                                      F.lit(1).alias("in"))))
    degrees = ends.groupBy("node").agg(F.sum("out").alias("out"), F.sum("in").alias("in"))
    broken = degrees.filter((F.col("out") > 1) | ((F.col("out") > 0) & (F.col("in") > 0)))
    return broken.limit(1).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that appears in ``edges`` (``src, dst``).

    ``component`` is the smallest node of its component.  Node values must be
    comparable (strings compare in binary order).  A self edge keeps a node
    that has no other edge.
    """
    shared_dir(edges.sparkSession)
    given = edges.select("src", "dst").checkpoint(eager=True)
    current = (given.filter(F.col("src") != F.col("dst"))
               .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
               .distinct())
    for _ in range(MAX_ROUNDS):
        if _is_star_forest(current):
            break
        current = _small_star(_large_star(current).distinct()).distinct().checkpoint(eager=True)
    else:
        raise RuntimeError("connected components did not converge")
    nodes = (given.select(F.col("src").alias("node"))
             .unionByName(given.select(F.col("dst").alias("node"))).distinct())
    centres = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return (nodes.join(centres, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
