"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.llm.common import written


def _stars(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node to the least of them and the node itself.

    Both ways, only larger neighbours move; else the node and its smaller ones.
    """
    near = links
    if both_ways:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = near.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    moved = near.join(least, "a")
    if both_ways:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` of every linked node: the least node it is connected with.

    ``links`` has the columns ``a`` and ``b``. Stars are merged until nothing
    changes, which takes about the logarithm of the longest path in steps.
    """
    now = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a != b").distinct(), "links")
    mark = None
    while True:
        now = written(_stars(_stars(now, True), False), "links")
        last, mark = mark, now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == last:
            roots = now.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
