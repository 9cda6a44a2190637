"""Dense surrogate keys without a single-partition sort.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are sorted globally (range partitioning plus a sort inside
each partition) and tagged with ``monotonically_increasing_id``, whose upper
bits are the partition index and whose lower 33 bits count rows inside the
partition in sorted order. That result is written once to the session's
checkpoint folder with the row id as a column, so the counts and the
numbering read the same rows even if range bounds would be re-sampled or an
executor is lost.
Each partition's offset is the number of rows in all earlier partitions,
computed from one count per partition; the key is offset plus position plus
one, so keys are exactly 1..N whatever the partitioning.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL_BITS = 33
_ROW_ID = "_strata_row_id"
_PART = "_strata_part"
_OFFSET = "_strata_offset"
_ROWS = "_strata_rows"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context at the checkpoint folder named by ``spark.checkpoint.dir``.

    The setting names the cluster's shared folder; it is read, never invented.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: dense keys and lineage cuts need a shared checkpoint folder"
        )
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back, cutting its lineage.

    Parquet is written by a single job (a reliable RDD checkpoint would
    compute its input twice), it is columnar and compressed, and later
    readers prune columns from it. The folder is new for every call and
    lives as long as the checkpoint folder's retention.
    """
    spark = df.sparkSession
    base = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{base}/strata-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def asc_nulls_first(cols: Sequence[str | Column]) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_first() for c in cols]


def partition_offsets(df: DataFrame, part: Column, weight: Column) -> tuple[DataFrame, int]:
    """Per partition index, the total ``weight`` of all earlier partitions, and the grand total.

    The sizes have one row per non-empty partition, so they are bounded by the
    partition count, never by the data; they are brought to the driver once
    and returned as a small table for a broadcast join.
    """
    sizes = df.groupBy(part.alias(_PART)).agg(F.sum(weight).alias(_ROWS)).orderBy(_PART).collect()
    rows, running = [], 0
    for row in sizes:
        rows.append((int(row[_PART]), running))
        running += int(row[_ROWS] or 0)
    offsets = df.sparkSession.createDataFrame(rows, f"{_PART} long, {_OFFSET} long")
    return offsets, running


class Keyed:
    """A DataFrame with a dense key, and its exact row count."""

    def __init__(self, df: DataFrame, row_count: int):
        self.df = df
        self.row_count = row_count


def with_dense_key(df: DataFrame, key: str, order_by: Sequence[Column], first: bool = True) -> Keyed:
    """Add ``key`` = 1..N in ``order_by`` order (ties must be broken by the caller).

    ``order_by`` should list every output column so that the numbering is
    deterministic; equal rows are interchangeable. The key is placed first
    unless ``first=False``.
    """
    sorted_rows = df.orderBy(*order_by).withColumn(_ROW_ID, F.monotonically_increasing_id())
    sorted_rows = checkpointed(sorted_rows)

    part = F.shiftright(F.col(_ROW_ID), _LOCAL_BITS)
    position = F.col(_ROW_ID).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))

    offsets, total = partition_offsets(sorted_rows, part, F.lit(1))

    numbered = (
        sorted_rows.withColumn(_PART, part)
        .join(F.broadcast(offsets), _PART, "inner")
        .withColumn(key, (F.col(_OFFSET) + position + F.lit(1)).cast("long"))
    )
    cols = [c for c in df.columns if c != key]
    ordered = [key, *cols] if first else [*cols, key]
    return Keyed(numbered.select(*ordered), int(total))
