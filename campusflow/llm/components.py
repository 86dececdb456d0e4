"""Connected components of a link table, by Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it reaches.

    ``links`` has two BIGINT columns ``a`` and ``b``; direction, repeats and
    self-links don't matter, and rows with a NULL end are ignored.  Returns
    ``node, component`` for every node with a link to another one.

    Each round rewrites the links twice without changing what they connect:
    every node hands the lowest node it knows to its higher neighbours, then
    to its lower ones.  The links shrink to stars around each component's
    smallest node in a number of rounds that grows with the logarithm of the
    component's size, also for long chains.  Neighbours are only ever
    aggregated to a minimum, never gathered, so a node with very many links
    is no burden.
    """
    edges = materialize(
        links.where("a IS NOT NULL AND b IS NOT NULL AND a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _are_stars(edges):
        known = edges.select("a", F.col("b").alias("other")).union(edges.select(F.col("b"), F.col("a")))
        lowest = known.groupBy(F.col("a").alias("b")).agg(F.min("other").alias("low"))
        upward = (edges.join(lowest, "b").select("a", F.least("b", "low").alias("b"))).distinct()
        least = upward.groupBy("a").agg(F.min("b").alias("low"))
        downward = upward.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(downward.union(least).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node has one lower neighbour at most, and no neighbour has one itself."""
    nodes = edges.select("a").union(edges.select("b").distinct())
    return nodes.groupBy("a").count().where("count > 1").isEmpty()
