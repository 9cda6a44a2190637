"""Joins whose broadcast side has a checked size, and lookups that survive hot keys.

A side is broadcast only when its size is proven below a limit: either its
exact row count is already known (a stored dimension), or a count shows it is
within the limit. Otherwise the join shuffles. For lookups (few right rows per
key) whose left side may hold a hot key, ``salted_lookup`` spreads each hot key
over several tasks; ``lookups`` chains several and finds the hot keys of all
their columns in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.keys import checkpointed

MAX_BROADCAST_BYTES_CONF = "spark.strata.broadcastMaxBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024
HOT_KEY_ROWS_CONF = "spark.strata.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 1_000_000
SALTS_CONF = "spark.strata.hotKeySalts"
DEFAULT_SALTS = 64
HOT_KEY_SAMPLE_CONF = "spark.strata.hotKeySample"
DEFAULT_HOT_KEY_SAMPLE = 0.01


def max_broadcast_bytes(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(MAX_BROADCAST_BYTES_CONF, None)
    return int(value) if value else DEFAULT_MAX_BROADCAST_BYTES


# Estimated bytes per value of each type, as in Spark's size estimates (strings taken as 100 bytes).
_TYPE_BYTES = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.DateType: 4, T.FloatType: 4,
    T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8, T.TimestampNTZType: 8, T.StringType: 100,
}


def row_width(schema: T.StructType) -> int:
    """Estimated bytes per row: type sizes plus per-row overhead."""
    return 8 + sum(_TYPE_BYTES.get(type(f.dataType), 16) for f in schema.fields)


def at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` has at most ``rows`` rows. A count, unlike a limit, sends no rows to a single task."""
    return df.count() <= rows


def measured_bytes(df: DataFrame) -> int:
    """Bytes of all rows as Spark keeps them: a word per field, and strings in whole words."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    words = 1 + len(df.columns) + sum((F.ceil(F.coalesce(F.octet_length(c), F.lit(0)) / 8) for c in strings), F.lit(0))
    return 8 * int(df.agg(F.sum(words)).first()[0] or 0)


def fits_broadcast(df: DataFrame, row_count: int | None = None) -> bool:
    """Whether ``df`` is proven small; a table of known row count is measured if only the estimate is too large."""
    limit = max_broadcast_bytes(df)
    limit_rows = max(1, limit // row_width(df.schema))
    if row_count is None:
        return at_most(df, limit_rows)
    if row_count <= limit_rows:
        return True
    plain = all(type(f.dataType) in _TYPE_BYTES for f in df.schema.fields)
    return plain and row_count * 8 * (1 + len(df.columns)) <= limit and measured_bytes(df) <= limit


def hash_hinted(df: DataFrame, row_count: int | None) -> DataFrame:
    """``df`` marked to be held as a hash table in each task of a shuffle join, if its average share is small.

    The larger side is then neither sorted nor spilled. Without a known row count
    the join sorts both sides, which needs no memory for either.
    """
    share = (row_count or 0) * row_width(df.schema) // int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.hint("shuffle_hash") if row_count is not None and share <= max_broadcast_bytes(df) else df


def checked_join(
    left: DataFrame,
    right: DataFrame,
    on: Column | str | list,
    how: str = "left",
    right_rows: int | None = None,
) -> DataFrame:
    """Join, broadcasting ``right`` only when its size is proven small."""
    side = F.broadcast(right) if fits_broadcast(right, right_rows) else hash_hinted(right, right_rows)
    return left.join(side, on, how)


def _conf_int(df: DataFrame, name: str, default: int) -> int:
    value = df.sparkSession.conf.get(name, None)
    return int(value) if value else default


def hot_keys(
    left: DataFrame, columns: list[str], hot_rows: int | None = None, sample: float | None = None
) -> dict[str, DataFrame]:
    """Per column, the keys with about ``hot_rows`` rows or more, as ``_hot_key`` and ``_is_hot``.

    One partial aggregation over a seeded ``sample`` of the keys, stored, so that
    the joins that read it don't repeat it. Sampling only decides which keys are
    spread; a missed hot key is merely less balanced.
    """
    hot_rows = hot_rows or _conf_int(left, HOT_KEY_ROWS_CONF, DEFAULT_HOT_KEY_ROWS)
    if sample is None:
        configured = left.sparkSession.conf.get(HOT_KEY_SAMPLE_CONF, None)
        sample = float(configured) if configured else DEFAULT_HOT_KEY_SAMPLE
    keys = left.select(*columns)
    if sample < 1.0:
        keys = keys.sample(fraction=sample, seed=17)
    cells = F.array(*(F.struct(F.lit(i).alias("_column"), F.col(c).cast("string").alias("_key")) for i, c in enumerate(columns)))
    found = checkpointed(
        keys.select(F.inline(cells)).filter(F.col("_key").isNotNull()).groupBy("_column", "_key").agg(F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("_rows") >= max(1.0, hot_rows * min(sample, 1.0)))
    )
    return {
        c: found.filter(F.col("_column") == i).select(
            F.col("_key").cast(left.schema[c].dataType).alias("_hot_key"), F.lit(True).alias("_is_hot")
        )
        for i, c in enumerate(columns)
    }


def salted_lookup(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "left",
    hot_rows: int | None = None,
    salts: int | None = None,
    sample: float | None = None,
    hot: DataFrame | None = None,
    spread_by: Sequence[str] = (),
    right_rows: int | None = None,
) -> DataFrame:
    """Shuffle join of a large ``left`` to a lookup ``right`` that stays balanced when a key is hot.

    ``hot`` lists the hot keys if ``hot_keys`` has found them already. There are
    at most ``rows / hot_rows`` of them, which is checked before they are
    broadcast. Right rows of hot keys are replicated once per salt, and each left
    row of a hot key picks one replica by a hash of its own columns, so a hot
    key's rows spread over ``salts`` tasks. ``spread_by`` names the columns to
    hash where few are enough to tell rows apart; hashing every column computes
    each derived one twice, and those that the result doesn't need as well. Rows
    with a NULL key match nothing and spread too. Other keys join with salt 0. Every left row meets every right row
    of its key exactly once, so the result equals the plain join. With
    ``right_rows``, the rows of ``right``, the left side needs no sort.
    """
    salts = salts or _conf_int(left, SALTS_CONF, DEFAULT_SALTS)
    if hot is None:
        hot = hot_keys(left, [left_key], hot_rows, sample)[left_key]
    if not fits_broadcast(hot):
        return left.join(right, left[left_key] == right[right_key], how)
    hot = F.broadcast(hot)
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by or left.columns]), F.lit(salts))
    salted_left = (
        left.join(hot, left[left_key] == hot["_hot_key"], "left")
        .withColumn("_salt", F.when(F.col("_is_hot") | left[left_key].isNull(), spread).otherwise(F.lit(0)))
        .drop("_hot_key", "_is_hot")
    )
    replicas = F.when(F.col("_is_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_right = (
        right.join(hot, right[right_key] == hot["_hot_key"], "left")
        .withColumn("_right_salt", F.explode(replicas.cast("array<long>")))
        .drop("_hot_key", "_is_hot")
    )
    cond = (salted_left[left_key] == salted_right[right_key]) & (salted_left["_salt"] == salted_right["_right_salt"])
    return salted_left.join(hash_hinted(salted_right, right_rows), cond, how).drop("_salt", "_right_salt")


class Lookup(NamedTuple):
    """A lookup table, the columns it is matched by, and its row count where known."""

    right: DataFrame
    left_key: str
    right_key: str
    right_rows: int | None = None


def lookups(left: DataFrame, wanted: list[Lookup], how: str = "left", spread_by: Sequence[str] = ()) -> DataFrame:
    """Join several lookup tables in turn: broadcast those proven small, salted shuffle joins for the others.

    ``spread_by`` is passed on to ``salted_lookup``.
    """
    large = [w.left_key for w in wanted if not fits_broadcast(w.right, w.right_rows)]
    hot = hot_keys(left, large) if large else {}
    for right, left_key, right_key, right_rows in wanted:
        if left_key in hot:
            left = salted_lookup(left, right, left_key, right_key, how, hot=hot[left_key], spread_by=spread_by, right_rows=right_rows)
        else:
            left = left.join(F.broadcast(right), left[left_key] == right[right_key], how)
    return left


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "left",
    right_rows: int | None = None,
) -> DataFrame:
    """Broadcast ``right`` when its size is proven small; otherwise a salted shuffle join."""
    return lookups(left, [Lookup(right, left_key, right_key, right_rows)], how)
