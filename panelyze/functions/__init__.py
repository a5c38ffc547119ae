"""Column expressions built only from Spark's built-in functions, so they stay
inside whole-stage code generation and never leave the JVM."""

from panelyze.functions.columns import (
    annual_period,
    csv_fields,
    decimal_text_to_double,
    first_name,
    hash_bucket,
    is_decimal_text,
    is_missing_cell,
    is_missing_number,
    is_usable,
    label_above,
    rate_per,
    trimmed,
    utc_year,
)

__all__ = [
    "annual_period",
    "csv_fields",
    "decimal_text_to_double",
    "first_name",
    "hash_bucket",
    "is_decimal_text",
    "is_missing_cell",
    "is_missing_number",
    "is_usable",
    "label_above",
    "rate_per",
    "trimmed",
    "utc_year",
]
