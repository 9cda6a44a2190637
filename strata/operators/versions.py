"""Ordered versions within a group: position, previous and next values.

Product versions are rows that share a normalised product key, ordered by
start and then by every other column. Each row needs its neighbours (the
next start for the derived end date, the previous cost for cost history).

Rows that are identical in every column are interchangeable, so they are
first collapsed to one row with a copy count (per input slice, so that no
single task has to expand a huge group of copies). The window then runs over
the collapsed rows, and each row is expanded back to its copies: inside a
run of copies the neighbour of a copy is an identical copy, and only the
last copy sees the next distinct row. Output has exactly one row per input
row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_COPIES = "_strata_copies"
_SLICE = "_strata_slice"
_COPY = "_strata_copy"
_BEFORE = "_strata_before"
_GROUP = "_strata_group"


def sequence_versions(
    df: DataFrame,
    group_key: Column,
    order_by: Sequence[str],
    carry: Sequence[str] = (),
    version_col: str = "version",
) -> DataFrame:
    """Add a 1-based ``version_col`` per group, and ``prev_<c>``/``next_<c>`` for each ``carry`` column.

    ``order_by`` lists source columns, compared ascending with NULLs first;
    it should end with every column so that only identical rows tie.
    ``carry`` columns must be among ``df``'s columns.
    """
    cols = df.columns
    sliced = df.withColumn(_GROUP, group_key).withColumn(_SLICE, F.spark_partition_id())
    collapsed = sliced.groupBy(_GROUP, *cols, _SLICE).agg(F.count(F.lit(1)).alias(_COPIES))

    w = Window.partitionBy(_GROUP).orderBy(*[F.col(c).asc_nulls_first() for c in order_by], F.col(_SLICE))
    before = F.coalesce(F.sum(_COPIES).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    with_neighbours = collapsed.withColumn(_BEFORE, before)
    for c in carry:
        with_neighbours = with_neighbours.withColumn(f"_prev_{c}", F.lag(c).over(w)).withColumn(
            f"_next_{c}", F.lead(c).over(w)
        )

    expanded = with_neighbours.withColumn(_COPY, F.explode(F.sequence(F.lit(1), F.col(_COPIES).cast("int"))))
    out = [F.col(c) for c in cols]
    out.append((F.col(_BEFORE) + F.col(_COPY)).cast("int").alias(version_col))
    for c in carry:
        out.append(F.when(F.col(_COPY) > 1, F.col(c)).otherwise(F.col(f"_prev_{c}")).alias(f"prev_{c}"))
        out.append(F.when(F.col(_COPY) < F.col(_COPIES), F.col(c)).otherwise(F.col(f"_next_{c}")).alias(f"next_{c}"))
    return expanded.select(*out)
