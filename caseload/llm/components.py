"""Connected components of a graph whose edges are the rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.session import checkpoint_root


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Replaces every edge (node, near) by one from `near` to the smallest of `node` and what lies next to it.

    The smallest neighbour is an aggregate joined back to the edges, so a node with very many edges is summed
    up before the shuffle, and its rows may be split among tasks.
    """
    smallest = edges.groupBy("node").agg(F.min("near").alias("least"))
    return edges.join(smallest, "node").select("node", "near", F.least("node", "least").alias("least"))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """One row (node, root) per node that has an edge to another one; the root is its component's smallest node.

    Alternates two steps until nothing changes: every node ties its larger neighbours, then itself and its
    smaller ones, to the smallest node it sees. Rows with a NULL end and edges from a node to itself are left
    out. Each round is checkpointed, which cuts the lineage.
    """
    checkpoint_root(edges.sparkSession)
    ends = F.greatest(left, right).alias("node"), F.least(left, right).alias("near")
    edges = edges.filter(F.col(left) != F.col(right)).select(*ends).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("near", "node"))
        larger = _to_smallest(both).filter("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))
        seen = _to_smallest(larger.distinct())
        smaller = seen.filter("near > least").select(F.col("near").alias("node"), F.col("least").alias("near"))
        edges = smaller.union(seen.select("node", F.col("least").alias("near"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select("node", F.col("near").alias("root"))
        before = now
