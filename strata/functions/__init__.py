"""Column expressions: the row-level rules of the warehouse."""

from strata.functions.cleanse import (
    NOT_AVAILABLE,
    decode,
    decode_crm_gender,
    decode_marital_status,
    decode_product_line,
    default_null_cost,
    derive_category_id,
    derive_product_number,
    normalize_country,
    normalize_erp_gender,
    null_future_date,
    repair_price,
    repair_sales,
    resolve_gender,
    sales_inconsistent,
    strip_id_prefix,
    strip_id_separators,
    trim_names,
)
from strata.functions.dates import datetime_to_date, int_date_fails, month_diff, month_start, parse_int_date, whole_years
from strata.functions.text import code_form, has_leading_space, has_stray_spaces, match_key, strip_spaces

__all__ = [
    "NOT_AVAILABLE",
    "code_form",
    "decode",
    "decode_crm_gender",
    "decode_marital_status",
    "decode_product_line",
    "datetime_to_date",
    "default_null_cost",
    "derive_category_id",
    "derive_product_number",
    "has_leading_space",
    "has_stray_spaces",
    "int_date_fails",
    "match_key",
    "month_diff",
    "month_start",
    "normalize_country",
    "normalize_erp_gender",
    "null_future_date",
    "parse_int_date",
    "repair_price",
    "repair_sales",
    "resolve_gender",
    "sales_inconsistent",
    "strip_id_prefix",
    "strip_id_separators",
    "strip_spaces",
    "trim_names",
    "whole_years",
]
