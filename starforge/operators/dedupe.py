"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__row_rank"


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order_by`` (put the newest first, NULLs last).

    The filter sits directly on ``row_number`` so Spark plans a group limit on
    both sides of the shuffle: a key holding many rows is cut to one row per
    input partition before it moves, which keeps a hot key from landing whole on
    one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)

