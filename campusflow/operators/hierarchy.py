"""Trees stored as parent links: every node's ancestors, and sums over whole branches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.session import materialize


def ancestors(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """Each node with itself and everything above it: ``<node>, ancestor, distance``.

    Each round joins the links found last to the parents of their upper ends,
    so a tree takes as many rounds as it has levels.  A pair is followed only
    once, which also ends rounds in links that run in circles.  Parents that
    are no nodes themselves count as ancestors without parents.
    """
    up = materialize(nodes.where(F.col(parent).isNotNull()).select(F.col(node).alias("_lower"), F.col(parent).alias("_upper")).distinct())
    ends = nodes.select(F.col(node)).union(up.select("_upper")).distinct()
    found = latest = materialize(ends.select(node, F.col(node).alias("ancestor"), F.lit(0).alias("distance")))
    while True:
        step = latest.join(up, latest["ancestor"] == up["_lower"]).select(
            node, F.col("_upper").alias("ancestor"), (F.col("distance") + 1).alias("distance")).distinct()
        latest = materialize(step.join(found, [node, "ancestor"], "left_anti"))
        if latest.isEmpty():
            return found
        found = found.unionByName(latest)


def branch_sums(facts: DataFrame, keys: list[str], node: str, values: list[str], above: DataFrame) -> DataFrame:
    """Sums of ``values`` per ``keys`` and node over the node and all below it; ``above`` comes from ``ancestors``."""
    return (facts.join(above.select(node, "ancestor"), node)
            .groupBy(*keys, F.col("ancestor").alias(node)).agg(*[F.sum(v).alias(v) for v in values]))
