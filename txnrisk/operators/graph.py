"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.session import work_path
from txnrisk.sources.sinks import write_table


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every
    node of the edges ``a`` and ``b`` that isn't its own root.

    Stars are grown until nothing changes: each node first passes its smallest
    neighbour to the larger ones, then to the smaller ones.  That takes about
    as many rounds as the logarithm of the longest chain.
    """
    def written(df: DataFrame) -> DataFrame:
        return write_table(df, work_path(df.sparkSession, "edges"))

    edges, before = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Written tables let Spark split the joins where a node has very many neighbours.
        least = written(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root")))
        grown = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        grown = written(grown.distinct())
        least = written(grown.groupBy("a").agg(F.min("b").alias("root")))
        down = grown.join(least, "a")
        edges = written(down.select(F.col("b").alias("a"), F.col("root").alias("b"))
                        .unionByName(least.select("a", F.col("root").alias("b"))).where("a != b").distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
