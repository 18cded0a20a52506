"""Globally ordered positions without a single-partition window.

Rows are written to the checkpoint folder and numbered as they lie in those
files, then range-partitioned and sorted on the order with that number last.
No two rows are equal in all of it, so even copies of one row spread over many
tasks, and a task that is run again after an executor is lost numbers its rows
the same way. Every row records its partition and its position there; the
positioned rows are written too, so everything derived from them (counts,
offsets, edges) agrees.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import discard, materialize

PART = "__part"
POS = "__pos"
_COPY = "__copy"


def position_rows(df: DataFrame, order_by: Sequence[Column], label: str) -> DataFrame:
    """``df`` plus ``__part`` (range partition) and ``__pos`` (increasing within it) in ``order_by`` order."""
    written = materialize(df, f"{label}-rows")
    positioned = (
        written.withColumn(_COPY, F.monotonically_increasing_id())
        .repartitionByRange(*order_by, F.col(_COPY))
        .sortWithinPartitions(*order_by, F.col(_COPY))
        .drop(_COPY)
        .withColumn(PART, F.spark_partition_id())
        .withColumn(POS, F.monotonically_increasing_id() - F.shiftleft(F.col(PART).cast("bigint"), 33))
    )
    result = materialize(positioned, label)
    discard(written)
    return result
