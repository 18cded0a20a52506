"""Validity intervals of versioned rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.neighbors import shift_within_keys


def derive_validity_end(
    df: DataFrame, keys: Sequence[str], start: str, end: str, tie_breakers: Sequence[Column] = ()
) -> DataFrame:
    """Set ``end`` to the next version's ``start`` within ``keys`` (NULL starts first); the last stays open.

    Versions form half-open intervals ``[start, end)``: no day is subtracted.
    The next version is found over a range-partitioned global order, so a key
    with very many rows (repeated copies, say) is spread over many tasks.
    """
    order = [F.col(start).asc_nulls_first(), *tie_breakers]
    return shift_within_keys(df, keys, order, start, end, step=1)


def match_version_at(
    facts: DataFrame,
    versions: DataFrame,
    fact_key: str,
    fact_date: str,
    version_key: str,
    start: str,
    end: str,
) -> DataFrame:
    """Left-join each fact row to the versions whose ``[start, end)`` holds its date.

    An equi-join on the key with the interval as an extra condition: Spark
    shuffles both sides on the key and only compares the few versions of each
    key, never all pairs. Rows with no valid version, or a NULL date, keep NULL
    version columns.
    """
    cond = (
        (F.col(fact_key) == F.col(version_key))
        & F.col(start).isNotNull()
        & (F.col(start) <= F.col(fact_date))
        & (F.col(end).isNull() | (F.col(end) > F.col(fact_date)))
    )
    return facts.join(versions, cond, "left")
