"""Connected components of a graph whose links may outgrow any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglake.config import work_dir


def _halves(links: DataFrame) -> DataFrame:
    return links.select(F.col("a").alias("x"), F.col("b").alias("y")).union(links.select("b", "a"))


def component_ids(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(id, component_id) of every id in ``links`` (columns a, b): the smallest id that it reaches.

    Alternates two star contractions until nothing moves: each id passes its
    larger neighbours, then its smaller ones, to its smallest neighbour. The
    number of rounds grows with the logarithm of the longest path. Each round
    is written to the shared folder, so a lost executor costs one round.
    """
    folder = work_dir(spark, "components")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # From here on a > b in every link.
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "0")
    state, n = None, 0
    while True:
        n += 1
        # The smallest neighbour (or the id itself) of every id, then the links moved to it.
        near = _halves(edges)
        least = near.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
        large = near.where("y > x").join(least, "x").select(F.col("y").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(smallest, "a")
                 .select(F.explode(F.array(F.struct(F.col("a").alias("a"), F.col("m").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
                 .select("l.*").where("a <> b").distinct())
        edges = saved(small, str(n))
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    roots = edges.select(F.col("b").alias("id")).distinct().withColumn("component_id", F.col("id"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(roots)
