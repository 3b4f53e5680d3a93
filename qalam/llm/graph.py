"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qalam.llm.common import stored


PARTS = 64


def _with_root(edges: DataFrame) -> DataFrame:
    """Add the smallest node at or next to ``a`` (root) to every edge.

    A node's edges are handled in up to PARTS groups, so a hub that a third of
    all nodes link to does not land in one task.
    """
    parts = edges.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS)))
    lows = parts.groupBy("a", "part").agg(F.min("b").alias("low"))
    root = F.least(F.min("low").over(Window.partitionBy("a")), F.col("a"))
    return parts.join(lows.select("a", "part", root.alias("root")), ["a", "part"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    return _with_root(edges.union(edges.select("b", "a"))).where("b > a").select("b", "root").toDF("a", "b")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    node = F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b"))
    return _with_root(down).select(node, "root").toDF("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node (root) of every node that has an edge.

    ``edges`` has two columns of the same orderable type.  Each round writes
    its edges to the shared checkpoint folder, and rounds go on until nothing
    changes, so no neighbourhood is ever gathered in one place.
    """
    a, b = edges.columns
    edges = stored(edges.where(F.col(a) != F.col(b)).toDF("a", "b").distinct(), "components")
    mark = None
    while True:
        edges = stored(_small_star(_large_star(edges)).distinct(), "components")
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == mark:
            return edges.toDF("node", "root")
        mark = found
