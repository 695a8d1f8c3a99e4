"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prismark.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link.

    ``links`` has two columns of one orderable type; direction, order and
    repeats don't matter, links from a node to itself are ignored. Returns
    ``node, component``; no links give no rows.

    Stars grow in alternating steps: first each node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. Every step is
    an aggregate and a join on the node, so a node with very many links is
    never gathered in one place, and the number of steps grows with the
    logarithm of the longest path. Links stay in Spark; only a row count and a
    checksum reach the driver.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = cut_lineage(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct())
    state = None
    while (now := _state(edges)) != state:
        state = now
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u > v").distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u")
        edges = cut_lineage(
            small.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")
            .union(smallest.select("u", "m")).distinct())
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first())
