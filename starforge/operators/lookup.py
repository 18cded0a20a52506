"""Joins of a large table with one that fits into every executor's memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a few short columns: about 300 MB in an executor's memory.
MOST_ROWS = 3_000_000


def sent_if_small(written: DataFrame) -> DataFrame:
    """``written`` marked to be sent to all executors if it has at most :data:`MOST_ROWS` rows.

    A large table then meets it without being moved. Spark alone does so only
    below ``spark.sql.autoBroadcastJoinThreshold``. Hand over rows that have been
    written, as they are counted first, and join only the short columns needed.
    """
    return F.broadcast(written) if written.count() <= MOST_ROWS else written
