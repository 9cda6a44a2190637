"""Top-k with ties, globally and per group, without moving all rows into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANK_TMP = "_strata_rank"
_LARGER = "_strata_larger"


def top_k_per_group(df: DataFrame, group: str, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose ``rank()`` by ``value`` descending within ``group`` is at most ``k``.

    The rank is 1 plus the number of rows in the group with a strictly larger
    value, so ties at the boundary are all kept. The ``rank() <= k`` filter
    lets Spark plan a partial ``WindowGroupLimit`` before the shuffle, so even
    a group holding most rows sends only its local top k (and ties) per task.
    """
    w = Window.partitionBy(group).orderBy(F.col(value).desc())
    return df.withColumn(rank_col, F.rank().over(w).cast("int")).filter(F.col(rank_col) <= k)


def top_k_global(df: DataFrame, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows with fewer than ``k`` rows strictly larger in ``value`` (ties kept), with their rank.

    The k-th largest value is found with a distributed ``orderBy().limit()``
    (each task keeps its own top k). Every row at or above it survives; the
    rank of a survivor needs only the counts of the at most ``k`` distinct
    surviving values, so no step holds more than ``k`` distinct values.
    """
    values = df.filter(F.col(value).isNotNull())
    kth = values.select(value).orderBy(F.col(value).desc()).limit(k).agg(F.min(value)).first()[0]
    if kth is None:
        return df.withColumn(rank_col, F.lit(None).cast("int")).limit(0)
    survivors = values.filter(F.col(value) >= F.lit(kth))
    counts = survivors.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    larger = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        value, (F.coalesce(F.sum("_n").over(larger), F.lit(0)) + 1).cast("int").alias(rank_col)
    )
    return survivors.join(F.broadcast(ranks), value, "inner").filter(F.col(rank_col) <= k)
