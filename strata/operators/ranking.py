"""Distributed prefix sums over an ordered column.

Ranking a value among all values ("how many rows are strictly smaller")
needs a running total in value order. An unpartitioned window would move
every row into one task; instead the rows are sorted globally, tagged with
``monotonically_increasing_id`` and written once to the checkpoint folder;
each sorted partition's total is computed (one row per partition), and the
running total inside a partition is added to the totals of all earlier
partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.keys import checkpointed, partition_offsets

_ROW_ID = "_strata_row_id"
_PART = "_strata_part"
_OFFSET = "_strata_offset"
_LOCAL_BITS = 33


def exclusive_prefix_sum(df: DataFrame, order_col: str, weight_col: str, out_col: str, descending: bool = False) -> tuple[DataFrame, int]:
    """Add ``out_col`` = sum of ``weight_col`` over all rows strictly before each row in ``order_col`` order.

    ``order_col`` values should be distinct (aggregate first). Returns the
    result and the grand total of the weights.
    """
    order = F.col(order_col).desc_nulls_last() if descending else F.col(order_col).asc_nulls_first()
    tagged = checkpointed(df.orderBy(order).withColumn(_ROW_ID, F.monotonically_increasing_id()))
    part = F.shiftright(F.col(_ROW_ID), _LOCAL_BITS)

    offsets, grand_total = partition_offsets(tagged, part, F.col(weight_col))

    earlier_rows = Window.partitionBy(_PART).orderBy(_ROW_ID).rowsBetween(Window.unboundedPreceding, -1)
    local = F.coalesce(F.sum(weight_col).over(earlier_rows), F.lit(0))
    result = (
        tagged.withColumn(_PART, part)
        .join(F.broadcast(offsets), _PART, "inner")
        .withColumn(out_col, (F.col(_OFFSET) + local).cast("long"))
        .drop(_ROW_ID, _PART, _OFFSET)
    )
    return result, int(grand_total)


def strictly_worse_counts(df: DataFrame, value_col: str, out_col: str, worse_is_larger: bool) -> tuple[DataFrame, int]:
    """Per distinct value of ``value_col``: how many rows of ``df`` have a strictly worse value.

    Rows are first counted per value (a partial aggregation), so only the
    distinct values are sorted. Returns ``(value_col, out_col)`` and the row count.
    """
    counts = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    # Worse = larger: sort descending, so the rows before a value are the larger ones.
    ranked, total = exclusive_prefix_sum(counts, value_col, "_n", out_col, descending=worse_is_larger)
    return ranked.select(value_col, out_col), total
