"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigline.llm.shared import shared_folder


def _least(links: DataFrame) -> DataFrame:
    """The smallest neighbour of each ``a``, cut off so that a hot document's links can be split in a join."""
    return links.groupBy("a").agg(F.min("b").alias("least")).checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of ``links`` (a, b).

    Alternates the large-star and small-star steps of Kiveris et al. until
    every node hangs on the smallest one of its component.  Each step moves
    whole links by joins; nothing is gathered per node.  Checkpoints go to the
    folder of ``spark.checkpoint.dir``.
    """
    shared_folder(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _least(both).withColumn("least", F.least("a", "least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct().checkpoint()
        least = _least(large)
        moved = large.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = moved.union(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        state = now
