"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that occurs in ``links`` (a, b: long,
    a <> b), as (node, component), the smallest node naming the component.

    Alternates two steps until every node points at the smallest of its
    component: every node passes the smallest node it knows first to its
    larger neighbours, then to its smaller ones. Each is an aggregation and a
    join, so a node with very many links is never gathered in one place. No
    links give no rows.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    while True:
        both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.least("node", F.min("component")).alias("least"))
        larger = both.join(least, "node").where("component > node").select(
            F.col("component").alias("node"), F.col("least").alias("component"))
        least = larger.groupBy("node").agg(F.min("component").alias("least"))
        smaller = larger.join(least, "node").where("component > least").select(
            F.col("component").alias("node"), F.col("least").alias("component"))
        edges = stored(smaller.unionByName(least.withColumnRenamed("least", "component")).distinct(), "components")
        # Done when no node has two edges and none is itself pointed at.
        ends = edges.select("node", F.lit(1).alias("points")).unionByName(
            edges.select(F.col("component").alias("node"), F.lit(0).alias("points")).distinct())
        if ends.groupBy("node").agg(F.count("*").alias("ends"), F.sum("points").alias("points")).where(
                "ends > 1 and points > 0").isEmpty():
            return edges
