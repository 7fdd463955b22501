"""Built-in column expressions used across the library.

All of them compile to JVM expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Text that a strict dd/mm/yyyy date and a strict HH:MM clock time must match.
DMY_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
HHMM_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def binary_label(source: str | Column, negatives: Iterable[int] = (3,)) -> Column:
    """0 for a value in ``negatives``, 1 for any other non-null value, null for null."""
    c = _col(source)
    return F.when(c.isin(*list(negatives)), F.lit(0)).when(c.isNotNull(), F.lit(1)).cast("int")


def fatal_or_serious(severity: str | Column) -> Column:
    """True for severity codes 1 (fatal) and 2 (serious)."""
    return _col(severity).isin(1, 2)


def keyed_uniform(purpose: str, seed: int, *values: str | Column) -> Column:
    """A repeatable uniform number in [0, 1) derived from key values.

    The text ``purpose:seed:v1:...:vn`` (integers in plain decimal) is hashed with MD5; the
    first 8 hex digits, read as an unsigned integer and divided by 2^32, give the number.
    The result depends only on the values, never on partitioning or row order. Values must
    be non-null integers or strings.
    """
    text = F.concat_ws(":", F.lit(purpose), F.lit(str(seed)), *[_col(v).cast("string") for v in values])
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint").cast("double") / F.lit(4294967296.0)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def parse_dmy_date(text: str | Column) -> Column:
    """A dd/mm/yyyy text as a date; null unless it has that exact shape and is a real day."""
    c = _col(text)
    return F.when(c.rlike(DMY_PATTERN), F.try_to_date(c, "dd/MM/yyyy"))


def parse_hhmm_hour(text: str | Column) -> Column:
    """The hour of an HH:MM clock time (00-23, minute 00-59); null when unreadable."""
    c = _col(text)
    return F.when(c.rlike(HHMM_PATTERN), F.substring(c, 1, 2).cast("int"))


def parse_hhmm_minute(text: str | Column) -> Column:
    """The minute of an HH:MM clock time; null when unreadable."""
    c = _col(text)
    return F.when(c.rlike(HHMM_PATTERN), F.substring(c, 4, 2).cast("int"))


def local_timestamp(date_text: str | Column, time_text: str | Column) -> Column:
    """Date plus clock time as a timestamp without time zone; null if either is unreadable."""
    day = parse_dmy_date(date_text)
    hour = parse_hhmm_hour(time_text)
    minute = parse_hhmm_minute(time_text)
    stamp = F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), hour, minute, F.lit(0).cast("decimal(8,6)")
    )
    return F.when(day.isNotNull() & hour.isNotNull(), stamp)


def normalize_name(text: str | Column) -> Column:
    """Upper-case, trim surrounding white space and collapse inner runs to one blank."""
    c = _col(text)
    return F.upper(F.regexp_replace(F.regexp_replace(c, r"\s+", " "), r"^ | $", ""))


def normalize_key(text: str | Column) -> Column:
    """A key with surrounding white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(_col(text), r"^\s+|\s+$", ""))


def is_null_or_nan(name: str, dtype) -> Column:
    """Null test that also treats NaN in floating columns as missing."""
    c = F.col(name)
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()
