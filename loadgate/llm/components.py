"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.llm.shared import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node and the smallest node it can reach: (node, root).

    ``links`` has two columns, a and b, of one ordered type.  Links are moved again and
    again to the smallest neighbour, first from each node's larger neighbours, then from its
    smaller ones, until every node hangs on its root.  The number of passes grows with the
    logarithm of the nodes.  A node's links are never gathered: its smallest neighbour is a
    partial aggregate that is joined back.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        # every node's neighbours above it move to the smallest node around it
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = edges.join(least.withColumnRenamed("a", "b"), "b") \
            .select("a", F.col("least").alias("b")).where("a <> b").distinct()
        # every node and its neighbours below it move to the smallest of these
        low = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("least").alias("b")) \
            .where("a <> b").unionByName(low.select("a", F.col("least").alias("b"))).distinct()
        edges = staged(small, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) \
                .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root"))
                             .distinct())
        before = state
