"""General data-quality check families.

Each check returns the offending rows (or, for a profile, the distinct
values) as a DataFrame, so it can be shown, counted or written for a person
to inspect. A predicate that evaluates to NULL flags nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import has_leading_space, has_stray_spaces


def key_counts(df: DataFrame, key: str, count_name: str = "row_count", flag_null: bool = True) -> DataFrame:
    """Keys occurring more than once (and the NULL key, when ``flag_null``), with their row counts.

    Counting is a partial aggregation, so a hot key is summed inside each task
    before the shuffle.
    """
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    keep = F.col(count_name) > 1
    if flag_null:
        keep = keep | F.col(key).isNull()
    return counted.filter(keep)


def leading_spaces(df: DataFrame, cols: Sequence[str], trailing: bool = False) -> DataFrame:
    """Rows where any of ``cols`` has a leading space (or, with ``trailing``, any stray space)."""
    test = has_stray_spaces if trailing else has_leading_space
    cond = None
    for c in cols:
        cond = test(c) if cond is None else (cond | test(c))
    return df.filter(cond)


def distinct_values(df: DataFrame, col: str, sort: bool = False) -> DataFrame:
    out = df.select(col).distinct()
    return out.orderBy(F.col(col).asc_nulls_first()) if sort else out


def outside_range(df: DataFrame, col: str, low, high) -> DataFrame:
    """Rows whose non-NULL ``col`` lies outside ``[low, high]``."""
    c = F.col(col)
    return df.filter((c < F.lit(low)) | (c > F.lit(high)))


def later_than(df: DataFrame, col: str, *others: str) -> DataFrame:
    """Rows where ``col`` is later than any of ``others`` (NULL comparisons flag nothing)."""
    cond = None
    for o in others:
        t = F.col(col) > F.col(o)
        cond = t if cond is None else (cond | t)
    return df.filter(cond)
