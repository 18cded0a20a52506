"""Generic key, grain and domain checks: each returns the offending groups; empty means the check passes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_primary_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that repeat or are NULL, with ``row_count``.

    Counts combine map-side, so a key repeated on many rows is summed where
    its rows lie.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return counts.where(any_null | (F.col("row_count") > 1))


def check_unique_grain(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values with more than one row, with ``row_count``."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("row_count") > 1)


def distinct_values(df: DataFrame, value: Column, name: str = "value") -> DataFrame:
    """The domain of ``value`` with the rows holding each value (NULL is a value of its own)."""
    return df.groupBy(value.alias(name)).agg(F.count(F.lit(1)).alias("row_count"))
