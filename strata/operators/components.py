"""Connected components of a link table, by alternating star operations.

Each round links every node's larger neighbours to its smallest neighbour,
then every node's smaller neighbours to the smallest of them. The components
stay the same while their trees flatten to stars within a logarithmic number
of rounds. All state is in DataFrames; each round is written to the
checkpoint folder, so a lost executor costs one round at most.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.keys import checkpointed


def _large_star(links: DataFrame) -> DataFrame:
    """links: (a, b) with a > b."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    down = links.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return down.unionByName(least.withColumnRenamed("least", "b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with a link; the component is its smallest node.

    Links may be repeated, in either direction, or lead to their own node. An
    empty table gives an empty table.
    """
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct()
    links = checkpointed(links)
    before, now = None, _state(links)
    while now != before:
        links = checkpointed(_small_star(_large_star(links)))
        before, now = now, _state(links)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
