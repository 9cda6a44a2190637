"""Deduplication: keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_strata_rank"


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    return df.filter(F.col(key).isNotNull())


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per ``key`` in ``order_by`` order.

    Written as ``row_number() = 1`` so Spark plans a ``WindowGroupLimit``
    before the shuffle as well as after it: each map task forwards at most
    one row per key, which keeps a hot key from flooding one reducer.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)
