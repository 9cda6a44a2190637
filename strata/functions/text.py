"""String column rules shared by cleansing, joins and checks.

Two normal forms are used throughout:

- ``code_form``: a code compared after removing spaces at both ends and
  upper-casing, as the cleansing rules compare status, gender, line and
  country codes.
- ``match_key``: a natural key compared upper-cased without trailing spaces,
  as the warehouse joins compare customer and product numbers. A leading
  space still prevents a match.

Only U+0020 counts as a space; tabs and other white space are kept, which is
what Spark's ``trim``/``rtrim`` do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove spaces (U+0020 only) at both ends."""
    return F.trim(col(c))


def code_form(c: str | Column) -> Column:
    """Spaces removed at both ends, then upper-cased."""
    return F.upper(F.trim(col(c)))


def match_key(c: str | Column) -> Column:
    """Upper-cased without trailing spaces: the form join keys are compared in."""
    return F.upper(F.rtrim(col(c)))


def has_leading_space(c: str | Column) -> Column:
    """True when the value, ignoring trailing spaces, is non-empty and starts with a space.

    This is what ``value != TRIM(value)`` means under a comparison that ignores
    trailing spaces. NULL gives NULL, which flags nothing in a filter.
    """
    return F.rtrim(col(c)).startswith(" ")


def has_stray_spaces(c: str | Column) -> Column:
    """Stricter form: leading or trailing spaces."""
    c = col(c)
    return c != F.trim(c)
