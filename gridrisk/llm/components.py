"""Connected components of very large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of ``edges`` that isn't the least of its component.

    ``edges`` has columns ``a`` and ``b`` of one type, in any direction; rows with
    a null or with equal ends link nothing. Large and small stars take turns:
    each node's neighbours are hung on the least of them until only stars are left.
    Minima are combined before a shuffle, so a node may have any number of neighbours. Each turn
    is written to the shared folder, which keeps plans short and survives lost executors.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(links, "links")
    while True:
        if links.groupBy("a").count().where("count > 1").isEmpty():
            if links.join(links.select(F.col("b").alias("a")), "a", "left_semi").isEmpty():
                return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("e"))
        links = materialize(small.select("e.a", F.col("e.least").alias("b")).where("a != b").distinct(), "links")
