"""Row and column maintenance expressed as new DataFrames (Parquet has no in-place change)."""

from __future__ import annotations

import datetime as dt

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def trim_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Leading and trailing spaces removed from ``cols`` in one projection."""
    return df.withColumns({c: F.trim(F.col(c)) for c in cols})


def add_load_timestamp(df: DataFrame, loaded_at: dt.datetime | None = None, name: str = "dwh_create_date") -> DataFrame:
    """Stamp every row with the run's load time (a ``timestamp_ntz``), by default the current time."""
    stamp = loaded_at or dt.datetime.now().replace(microsecond=0)
    return df.withColumn(name, F.lit(stamp.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"))


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key columns are all present."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def sort_report(df: DataFrame, cols: list[Column]) -> DataFrame:
    """A small diagnostic result in a stable order for reading."""
    return df.orderBy(*cols)


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Rows matching ``cond`` get the new column values; other rows keep theirs. Write the result as a new table."""
    return df.withColumns({name: F.when(cond, value).otherwise(F.col(name)) for name, value in assignments.items()})


class RetypeError(ValueError):
    """A value does not convert to the requested type."""


def retype_column(df: DataFrame, name: str, convert: Column, failures: int = 20) -> DataFrame:
    """``name`` replaced by ``convert`` (an expression over it), refusing when a present value does not convert.

    The check is one filtered scan; up to ``failures`` offending values are
    quoted in the error.
    """
    bad = df.where(F.col(name).isNotNull() & convert.isNull()).select(name).limit(failures).collect()
    if bad:
        raise RetypeError(f"{name} has values that do not convert: {[r[0] for r in bad]}")
    return df.withColumn(name, convert)
