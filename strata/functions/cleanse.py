"""Column-level cleansing rules of the silver layer.

Every rule is a plain Column expression so it stays inside whole-stage
codegen; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import code_form, col, strip_spaces

NOT_AVAILABLE = "n/a"

# Code tables of the cleansing rules: source code (after trim and upper-case) -> label.
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}
CRM_GENDER_CODES = {"M": "Male", "F": "Female"}
PRODUCT_LINE_CODES = {"R": "Road", "S": "Other Sales", "M": "Mountain", "T": "Touring"}
ERP_GENDER_CODES = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}
COUNTRY_CODES = {"US": "United States", "USA": "United States", "DE": "Germany"}


def decode(c: str | Column, mapping: Mapping[str, str], default: str | Column = NOT_AVAILABLE) -> Column:
    """Map a code, compared trimmed and upper-cased, to its label; anything else gives ``default``."""
    key = code_form(c)
    expr = None
    for code, label in mapping.items():
        expr = F.when(key == code, label) if expr is None else expr.when(key == code, label)
    fallback = default if isinstance(default, Column) else F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)


def decode_marital_status(c: str | Column) -> Column:
    return decode(c, MARITAL_STATUS_CODES)


def decode_crm_gender(c: str | Column) -> Column:
    """``M``/``F`` only: the full word ``Male`` is not a CRM code and gives ``n/a``."""
    return decode(c, CRM_GENDER_CODES)


def decode_product_line(c: str | Column) -> Column:
    return decode(c, PRODUCT_LINE_CODES)


def normalize_erp_gender(c: str | Column) -> Column:
    return decode(c, ERP_GENDER_CODES)


def normalize_country(c: str | Column) -> Column:
    """Codes become names; blank or NULL becomes ``n/a``; other values are trimmed and kept as written."""
    c = col(c)
    t = strip_spaces(c)
    kept = F.when(c.isNull() | (t == ""), F.lit(NOT_AVAILABLE)).otherwise(t)
    return decode(c, COUNTRY_CODES, default=kept)


def trim_names(c: str | Column) -> Column:
    """First and last names without spaces at both ends (tabs and other white space stay)."""
    return strip_spaces(c)


def derive_category_id(product_key: str | Column) -> Column:
    """First five characters of the source product key, ``-`` replaced by ``_``."""
    return F.translate(F.substring(col(product_key), 1, 5), "-", "_")


def derive_product_number(product_key: str | Column) -> Column:
    """Source product key from its seventh character on; empty when shorter."""
    return F.substring(col(product_key), 7, 2147483647)


def default_null_cost(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(0))


def strip_id_prefix(c: str | Column, prefix: str = "NAS") -> Column:
    """Remove one leading ``prefix`` in any letter case."""
    c = col(c)
    return F.when(F.upper(c).startswith(prefix.upper()), F.substring(c, len(prefix) + 1, 2147483647)).otherwise(c)


def strip_id_separators(c: str | Column) -> Column:
    return F.replace(col(c), F.lit("-"), F.lit(""))


def null_future_date(c: str | Column, as_of: _dt.datetime | _dt.date) -> Column:
    """NULL when later than the date of ``as_of``; there is no lower bound."""
    day = as_of.date() if isinstance(as_of, _dt.datetime) else as_of
    c = col(c)
    return F.when(c > F.lit(day), F.lit(None).cast("date")).otherwise(c)


def resolve_gender(crm: str | Column, erp: str | Column) -> Column:
    """CRM gender unless it is ``n/a``; then the ERP gender; then ``n/a``."""
    crm, erp = col(crm), col(erp)
    return F.when(crm != NOT_AVAILABLE, crm).otherwise(F.coalesce(erp, F.lit(NOT_AVAILABLE)))


def repair_sales(sales: str | Column, qty: str | Column, price: str | Column) -> Column:
    """Quantity times absolute price when the amount is missing, not positive or inconsistent.

    The product is taken as BIGINT. One that doesn't fit INT gives NULL, which
    the consistency check then lists.
    """
    s, q, p = col(sales), col(qty), col(price)
    expected = q.cast("bigint") * F.abs(p.cast("bigint"))
    bad = s.isNull() | (s <= 0) | (q.isNotNull() & p.isNotNull() & (s != expected))
    return F.when(bad, expected.try_cast("int")).otherwise(s)


def repair_price(sales: str | Column, qty: str | Column, price: str | Column) -> Column:
    """Raw amount divided by quantity, truncated toward zero, when the price is missing or not positive.

    Reads the raw amount, not the repaired one, so both repairs are taken in
    one projection. A zero or NULL quantity gives NULL.
    """
    s, q, p = col(sales), col(qty), col(price)
    derived = F.call_function("div", s, F.nullif(q, F.lit(0))).try_cast("int")
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p)


def sales_inconsistent(sales: str | Column, qty: str | Column, price: str | Column) -> Column:
    """Any of the three missing or not positive, or amount different from quantity times price.

    Under three-valued logic a NULL operand makes its own test TRUE through
    the ``isNull`` terms, so the OR is never NULL.
    """
    s, q, p = col(sales), col(qty), col(price)
    return (
        s.isNull() | q.isNull() | p.isNull()
        | (s <= 0) | (q <= 0) | (p <= 0)
        | (s != q.cast("bigint") * p)
    )
