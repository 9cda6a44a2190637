"""Date rules: integer ``yyyyMMdd`` parsing and calendar arithmetic."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import col


def parse_int_date(c: str | Column, strict: bool = False) -> Column:
    """A ``yyyyMMdd`` integer as a date.

    NULL, 0, or a value whose text is not exactly eight characters long gives
    NULL. An eight-character value that is not a calendar date (20230231)
    gives NULL too; with ``strict=True`` it raises instead.

    The date is assembled with integer arithmetic rather than by formatting
    and parsing text: an eight-character value that can be a date is a
    positive number from 10000000 to 99999999 (a negative one has a sign
    and seven digits, which is no date), so the year, month and day are its
    digit groups. The expression is kept short, because filters repeat it for
    every date they compare, and the JVM interprets methods that grow too long.
    """
    c = col(c)
    if strict:
        text = c.cast("string")
        return F.when(c.isNull() | (c == 0) | (F.length(text) != 8), F.lit(None).cast("date")).otherwise(
            F.to_date(text, "yyyyMMdd")
        )
    year = F.call_function("div", c, F.lit(10000)).cast("int")
    month = (F.call_function("div", c, F.lit(100)) % 100).cast("int")
    day = (c % 100).cast("int")
    midnight = [F.lit(0)] * 3
    return F.when((c >= 10000000) & (c <= 99999999), F.try_make_timestamp_ntz(year, month, day, *midnight).cast("date"))


def int_date_fails(c: str | Column) -> Column:
    """True for a non-NULL integer date that ``parse_int_date`` turns into NULL."""
    c = col(c)
    return c.isNotNull() & parse_int_date(c).isNull()


def datetime_to_date(c: str | Column) -> Column:
    """The date part of a timestamp."""
    return col(c).cast("date")


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c), "month")


def month_diff(start: str | Column, end: str | Column) -> Column:
    """12 times the year difference plus the month difference (calendar months crossed)."""
    start, end = col(start), col(end)
    return (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))


def whole_years(birth: str | Column, on: _dt.date | Column) -> Column:
    """Completed years from ``birth`` to ``on``: the year difference, less one before the birthday."""
    birth = col(birth)
    on = on if isinstance(on, Column) else F.lit(on)
    before_birthday = (F.month(on) < F.month(birth)) | (
        (F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth))
    )
    return (F.year(on) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def as_date(as_of: _dt.datetime | _dt.date) -> _dt.date:
    return as_of.date() if isinstance(as_of, _dt.datetime) else as_of
