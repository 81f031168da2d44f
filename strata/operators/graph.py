"""Connected components of a graph held as rows of links.

Two rewriting steps alternate until every node is linked straight to the
smallest node of its component. Each step only looks at a node and its
neighbours, chains shorten exponentially, and reliable checkpoints cut the
lineage between rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _to_smallest(links: DataFrame, keep: str) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` to the smallest node around ``a``."""
    smallest = links.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("_m"))
    return links.join(smallest, "a").where(keep).select(F.col("b").alias("a"), F.col("_m").alias("b"))


def linked_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Columns ``node`` and ``component``, its smallest linked node, for every node with a link.

    Links are undirected; repeated links and links of a node with itself are
    allowed, links with a NULL end are ignored. Only nodes linked to another
    node appear.
    """
    links = (links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("a") != F.col("b")))
             .distinct().checkpoint())
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _to_smallest(both, "b > a").where("a <> b").distinct()
        own = links.groupBy("a").agg(F.min("b").alias("b"))
        links = _to_smallest(links, "b <> _m").unionByName(own).distinct().checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame, node: str, key: str) -> DataFrame:
    """Label each node with the smallest node of its component.

    ``nodes`` has one column ``node``; ``edges`` links ``node`` to ``key``.
    Two nodes are connected when a chain of shared keys joins them. Each
    node is linked to the smallest node that shares a key with it, so a key
    that very many nodes share costs one link per node.
    """
    edges = edges.select(node, key).where(F.col(node).isNotNull() & F.col(key).isNotNull()).distinct().checkpoint()
    first = edges.groupBy(key).agg(F.min(node).alias("_first"))
    found = linked_components(edges.join(first, key), node, "_first")
    return (nodes.select(node).distinct().join(found.withColumnRenamed("node", node), node, "left")
            .select(node, F.coalesce("component", node).alias("label")))


def with_component_size(labels: DataFrame, label: str = "label") -> DataFrame:
    sizes = labels.groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return labels.join(sizes, label)
