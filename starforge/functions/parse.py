"""Safe conversions from raw text to typed values; a value that does not convert is NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java patterns; ``\z`` is the absolute end, since ``$`` also matches before a final line break.
_UNSIGNED = r"^[0-9]+\z"
_SIGNED = r"^-?[0-9]+\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_COMPACT_DATE = r"^[0-9]{8}\z"


def parse_unsigned_id(col: Column) -> Column:
    """Space-trimmed ASCII digits (leading zeros allowed) as ``bigint``; NULL otherwise or when out of range."""
    t = F.trim(col)
    return F.when(t.rlike(_UNSIGNED), t.try_cast("bigint"))


def parse_whole_number(col: Column) -> Column:
    """Space-trimmed optional minus and ASCII digits as ``bigint``; ``'12.5'``, ``'1,250'`` and blanks are NULL."""
    t = F.trim(col)
    return F.when(t.rlike(_SIGNED), t.try_cast("bigint"))


def parse_iso_date(col: Column, prefix: bool = True) -> Column:
    """Date from ``yyyy-MM-dd`` text of a real calendar date, else NULL.

    With ``prefix`` the first ten characters of the space-trimmed value are read,
    so ``'2020-01-01 00:00:00'`` and ``'2020-01-01\\r'`` give 2020-01-01; without it
    the whole trimmed value must be the date.
    """
    t = F.trim(col)
    if prefix:
        t = F.substring(t, 1, 10)
    # Behind the pattern guard, Spark's own date cast reads exactly yyyy-MM-dd and
    # rejects impossible days, without a formatter per value.
    return F.when(t.rlike(_ISO_DATE), t.try_cast("date"))


def parse_compact_date(col: Column, trim_leading: bool = False) -> Column:
    """Date from exactly eight digits ``yyyyMMdd`` of a real date; ``'0'``, six digits, ``'20190231'`` are NULL.

    Trailing spaces are ignored; leading spaces too when ``trim_leading``.
    """
    t = F.trim(col) if trim_leading else F.rtrim(col)
    iso = F.concat(F.substring(t, 1, 4), F.lit("-"), F.substring(t, 5, 2), F.lit("-"), F.substring(t, 7, 2))
    return F.when(t.rlike(_COMPACT_DATE), iso.try_cast("date"))


def fill_missing(col: Column, default) -> Column:
    """``default`` where the value is NULL; other values, negative ones included, stay."""
    return F.coalesce(col, F.lit(default))


def null_after(col: Column, limit: Column) -> Column:
    """NULL for values after ``limit`` (a future date, say); earlier values, however old, stay."""
    return F.when(col <= limit, col)
