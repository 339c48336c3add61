"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from roadwatch.llm.common import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to its smallest one."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("least"))
    return (both.filter(F.col("other") > F.col("node")).join(least, "node")
            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").filter(F.col("low") > F.col("least")).select("low", "least")
    return moved.union(least).toDF("high", "low").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) of the component of every ``node``.

    ``links`` has two columns of comparable node ids; direction, repeats and
    self-links do not matter.  The two star steps alternate until every
    component is a star around its smallest node, which takes a number of
    rounds logarithmic in its size; the table of links never grows.
    """
    a, b = links.columns
    links = stored(links.filter(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
        links = stored(_small_star(_large_star(links)), "links")
    leaves = links.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return leaves.union(links.select("low", "low").distinct())
