"""Running totals over a globally ordered table without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.positions import PART, POS, position_rows


def running_sum(df: DataFrame, order_by: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over this row and every row before it in ``order_by`` order.

    Rows are range-partitioned on the order, summed within each partition, and
    shifted by the totals of all earlier partitions (a table with one row per
    partition). Order by a unique key for a deterministic result.
    """
    positioned = position_rows(df, order_by, "running-sum")
    totals = positioned.groupBy(PART).agg(F.sum(value).alias("__t"))
    # One row per partition: small by construction.
    offsets = totals.select(
        PART,
        F.coalesce(
            F.sum("__t").over(Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    local = F.sum(value).over(
        Window.partitionBy(PART).orderBy(POS).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = positioned.withColumn("__local", local).join(F.broadcast(offsets), PART)
    return out.select(*df.columns, (F.col("__offset") + F.col("__local")).alias(name))
