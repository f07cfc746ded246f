"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.session import materialized


def _least(links: DataFrame) -> DataFrame:
    """Per node, its smallest neighbour."""
    return links.groupBy("node").agg(F.min("other").alias("least"))


def _all_point_at_roots(links: DataFrame) -> bool:
    twice = links.groupBy("node").count().filter("count > 1").select("node")
    chained = links.join(links.select(F.col("other").alias("node")), "node", "left_semi").select("node")
    return twice.unionByName(chained).isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; a root is its component's smallest node.

    ``links`` has two columns of numbers or names; direction, repeats and self-links do not
    matter, and rows with a null are dropped. Each round hangs every node's
    larger neighbours, then its smaller ones, on the smallest node it knows, so
    long chains shorten by a constant factor and the number of links never
    grows. Only a true-or-false answer per round reaches the driver.
    """
    a, b = (F.col(c) for c in links.columns)
    links = materialized(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .filter(a.isNotNull() & b.isNotNull() & (a != b))
        .distinct()
    )
    while not _all_point_at_roots(links):
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (
            both.join(_least(both), "node")
            .filter("other > node")
            .select(F.col("other").alias("node"), F.least("least", "node").alias("other"))
            .distinct()
        )
        smallest = _least(larger)
        links = materialized(
            larger.join(smallest, "node")
            .select(F.col("other").alias("node"), F.col("least").alias("other"))
            .filter("node != other")
            .unionByName(smallest.withColumnRenamed("least", "other"))
            .distinct()
        )
    return links.select("node", F.col("other").alias("root"))
