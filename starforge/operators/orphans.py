"""Rows whose reference matches nothing on the other side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY = "__ref_key"


def find_orphans(left: DataFrame, left_key: Column, right: DataFrame, right_key: Column) -> DataFrame:
    """Left rows whose non-NULL ``left_key`` equals no ``right_key``.

    NULL keys on the left are not reported and NULLs on the right hide nothing
    (unlike ``NOT IN``). The right side is reduced to distinct keys before the
    anti join, so repeats there cost nothing.
    """
    keys = right.select(right_key.alias(_KEY)).where(F.col(_KEY).isNotNull()).distinct()
    probe = left.withColumn(_KEY, left_key).where(F.col(_KEY).isNotNull())
    return probe.join(keys, _KEY, "left_anti").drop(_KEY)
