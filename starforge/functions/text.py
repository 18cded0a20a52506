"""Text clean-up rules for raw extract values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 spaces; other whitespace (CR, tab) stays."""
    return F.trim(col)


def strip_trailing_cr(col: Column) -> Column:
    """Remove one carriage return (and any spaces after it) from the end of a value.

    CSV files written with CRLF line ends and read with LF-only splitting leave a
    CR on the last column of every line.
    """
    return F.regexp_replace(col, r"\r *$", "")


def strip_key_prefix(col: Column, prefix: str = "NAS") -> Column:
    """Remove one leading ``prefix`` (matched in any case) from a customer number."""
    return F.regexp_replace(col, "(?i)^" + prefix, "")


def remove_key_separator(col: Column, sep: str = "-") -> Column:
    """Remove every ``sep`` character from a customer number."""
    return F.translate(col, sep, "")


def category_id_of(raw_key: Column) -> Column:
    """Category id packed in a raw product key: its first five characters, ``-`` read as ``_``."""
    return F.translate(F.substring(raw_key, 1, 5), "-", "_")


def product_code_of(raw_key: Column) -> Column:
    """Product code packed in a raw product key: everything from the seventh character on."""
    return F.substr(raw_key, F.lit(7))
