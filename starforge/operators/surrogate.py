"""Dense, ordered surrogate keys without moving a table to one task.

A global ``row_number`` over an unpartitioned window sends every row to a
single partition. Instead the rows are range-partitioned and sorted on the
ordering columns, each row records its partition and position, and the small
table of per-partition counts gives each partition its starting offset
(see :mod:`starforge.operators.positions`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.positions import PART, POS, position_rows

_OFFSET = "__offset"


def assign_surrogate_key(df: DataFrame, order_by: Sequence[Column], name: str) -> DataFrame:
    """Add ``name`` numbering the rows 1..N in ``order_by`` order, without gaps.

    ``order_by`` should identify rows uniquely for the numbering to be the same
    on every run; ties are numbered in an arbitrary but consistent order.
    """
    positioned = position_rows(df, order_by, "surrogate-key")
    counts = positioned.groupBy(PART).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: small by construction, so the running sum may use one task.
    offsets = counts.select(
        PART,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFFSET),
    )
    numbered = positioned.join(F.broadcast(offsets), PART).withColumn(
        name, (F.col(_OFFSET) + F.col(POS) + F.lit(1)).cast("bigint")
    )
    return numbered.select(name, *df.columns)
