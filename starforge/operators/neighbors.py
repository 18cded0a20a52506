"""The next or previous row's value within a key, in a global order, without gathering a key in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.positions import PART, POS, position_rows


def shift_within_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    value: str,
    name: str,
    step: int = 1,
) -> DataFrame:
    """Add ``name``: ``value`` of the next (``step=1``) or previous (``step=-1``) row with the same ``keys``.

    Equivalent to ``lead``/``lag`` over ``Window.partitionBy(keys).orderBy(order_by)``,
    but the rows are range-partitioned on ``keys`` and the order, so a key
    holding a large share of the rows is spread over many tasks. Within each
    partition the neighbour comes from a window over positions; a row at a
    partition edge takes the nearest edge row of the adjacent non-empty
    partition, from a table with one row per partition. The neighbour counts
    only when its keys equal the row's keys (NULL keys equal each other).
    Order by enough columns to make ties impossible for a deterministic result.
    """
    if step not in (1, -1):
        raise ValueError("step must be 1 or -1")
    order = [*[F.col(k).asc_nulls_first() for k in keys], *order_by]
    positioned = position_rows(df, order, "neighbors")
    carried = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)], F.col(value).alias("v"))
    w = Window.partitionBy(PART).orderBy(POS)
    near = F.lead(carried).over(w) if step == 1 else F.lag(carried).over(w)
    local = positioned.withColumn("__near", near)

    # The edge row each partition hands to its neighbour: first rows for "next", last rows for "previous".
    edges = positioned.groupBy(PART).agg(
        (F.min_by(carried, F.col(POS)) if step == 1 else F.max_by(carried, F.col(POS))).alias("__edge")
    )
    # One row per non-empty partition: small by construction, so one task may order it.
    across = Window.orderBy(PART)
    handed = edges.select(
        PART, (F.lead("__edge").over(across) if step == 1 else F.lag("__edge").over(across)).alias("__handed")
    )
    joined = local.join(F.broadcast(handed), PART, "left")
    neighbour = F.coalesce(F.col("__near"), F.col("__handed"))
    same_key = F.lit(True)
    for i, k in enumerate(keys):
        same_key = same_key & F.col(k).eqNullSafe(neighbour[f"k{i}"])
    return joined.select(*df.columns, F.when(neighbour.isNotNull() & same_key, neighbour["v"]).alias(name))
