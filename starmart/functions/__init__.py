"""Column-level expressions built only from ``pyspark.sql.functions`` (JVM side, codegen friendly)."""

from starmart.functions.text import (
    blank_to_null,
    email_is_valid,
    initcap_words,
    normalize_email,
    title_case,
    trim_text,
    upper_code,
    lookup_value,
    normalize_boolean,
)
from starmart.functions.dates import parse_iso_date, parse_by_shape, repair_end_date, year_month
from starmart.functions.numbers import parse_money, to_decimal, safe_ratio, rounded_percentage
from starmart.functions.keys import surrogate_key, SURROGATE_NULL

__all__ = [
    "blank_to_null",
    "email_is_valid",
    "initcap_words",
    "normalize_email",
    "title_case",
    "trim_text",
    "upper_code",
    "lookup_value",
    "normalize_boolean",
    "parse_iso_date",
    "parse_by_shape",
    "repair_end_date",
    "year_month",
    "parse_money",
    "to_decimal",
    "safe_ratio",
    "rounded_percentage",
    "surrogate_key",
    "SURROGATE_NULL",
]
