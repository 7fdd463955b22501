"""Column expressions shared by the operators: labels, keyed hashing, parsing, ratios."""

from roadlens.functions.columns import (
    binary_label,
    fatal_or_serious,
    keyed_uniform,
    normalize_key,
    normalize_name,
    parse_dmy_date,
    parse_hhmm_hour,
    parse_hhmm_minute,
    ratio,
    local_timestamp,
    is_null_or_nan,
)

__all__ = [
    "binary_label",
    "fatal_or_serious",
    "keyed_uniform",
    "normalize_key",
    "normalize_name",
    "parse_dmy_date",
    "parse_hhmm_hour",
    "parse_hhmm_minute",
    "ratio",
    "local_timestamp",
    "is_null_or_nan",
]
