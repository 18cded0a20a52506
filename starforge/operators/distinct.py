"""Counting different values in tasks whose memory does not grow with the table.

Spark's own ``count(DISTINCT ...)`` first gathers the different values of each
input file's share in memory, then those of each shuffle partition. Both grow
with the table. Here rows are dealt out first, to more tasks the more rows there
are, so each task holds the values of a bounded number of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000


def deal_rows(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` with equal ``keys`` in one task, and at most about :data:`ROWS_PER_TASK` of its ``rows`` in each."""
    return df.repartition(max(2, -(-rows // ROWS_PER_TASK)), *keys)


def count_different(
    df: DataFrame,
    groups: Sequence[str],
    values: Mapping[str, str],
    measures: Mapping[str, Column],
    rows: int,
    small_groups: bool = False,
) -> DataFrame:
    """Per group, how many different non-NULL values some columns hold, and sums, minima or maxima beside them.

    ``values`` maps result names to columns. ``measures`` maps result names to
    ``F.sum``, ``F.min`` or ``F.max`` of the column of that name. ``rows`` is about
    the number of rows in ``df``. Equal values of a group meet in one task and are
    combined there before the group is put together, so a group may hold any share
    of the rows. With ``small_groups``, whole groups meet, which moves rows once only.
    """
    # A row's measures go with its first value only, so they count once.
    copies = [
        F.struct(
            F.lit(i).alias("__kind"),
            F.col(column).cast("string").alias("__value"),
            *((F.col(m) if i == 0 else F.lit(None).cast(df.schema[m].dataType)).alias(m) for m in measures),
        )
        for i, column in enumerate(values.values())
    ]
    keys, copied = [*groups, "__kind", "__value"], rows * len(copies)
    if small_groups:
        dealt = deal_rows(df, copied, *groups).select(*groups, F.inline(F.array(*copies)))
    else:
        # Rows without a value have nothing to meet, so they need not lie together.
        apart = F.when(F.col("__value").isNull(), F.pmod(F.xxhash64(*measures), F.lit(1024)))
        keys.append("__apart")
        dealt = deal_rows(df.select(*groups, F.inline(F.array(*copies))).withColumn("__apart", apart), copied, *keys)
    once = dealt.groupBy(*keys).agg(*(how.alias(m) for m, how in measures.items()))
    counts = [F.count(F.when(F.col("__kind") == i, F.col("__value"))).alias(name) for i, name in enumerate(values)]
    return once.groupBy(*groups).agg(*counts, *(how.alias(m) for m, how in measures.items()))
