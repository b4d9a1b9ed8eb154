"""Connected components of a link table, by alternating large-star and small-star steps.

Each step re-hangs every node on the smallest neighbour it knows of, so the number of
steps grows with the logarithm of the longest chain, and the link table never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropdrain.session import materialize


def _smallest(links: DataFrame, node: str, other: str) -> DataFrame:
    return links.groupBy(node).agg(F.least(F.min(other), F.first(node)).alias("root"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("parent").alias("child"), F.col("child").alias("parent")))
    return (
        both.join(_smallest(both, "child", "parent"), "child").filter("parent > child")
        .select(F.col("parent").alias("child"), F.col("root").alias("parent")).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    hung = links.join(_smallest(links, "child", "parent"), "child")
    pairs = F.array(
        F.struct(F.col("child"), F.col("root").alias("parent")),
        F.struct(F.col("parent").alias("child"), F.col("root").alias("parent")),
    )
    return hung.select(F.inline(pairs)).filter("child > parent").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b BIGINT): the smallest node that
    can be reached, the node itself included. Links with a null end or from a node to
    itself are ignored; a table without links gives an empty result."""
    star = materialize(
        links.filter("a <> b").select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")).distinct()
    )
    state = None
    while True:
        found = star.agg(F.count("*"), F.expr("bit_xor(xxhash64(child, parent))")).first()
        if found == state or not found[0]:
            break
        state = found
        star = materialize(_small_star(_large_star(star)))
    roots = star.select("parent").distinct().select(F.col("parent").alias("node"), F.col("parent").alias("component"))
    return star.select(F.col("child").alias("node"), F.col("parent").alias("component")).unionByName(roots)
