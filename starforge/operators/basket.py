"""Co-occurrence counts of items within baskets (market-basket pairs)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def co_occurrence_counts(df: DataFrame, basket: str, item: str, min_baskets: int) -> DataFrame:
    """Unordered item pairs (``item_a`` < ``item_b``) with the number of baskets holding both.

    Only pairs found in at least ``min_baskets`` baskets are returned; rows
    without a basket id belong to no basket. Each
    basket is reduced to its distinct items first, and items in fewer than
    ``min_baskets`` baskets are dropped before the self-join: a pair is never
    more frequent than either of its items, so this prune is exact. The
    self-join is an equi-join on the basket, shuffled on the basket id, and
    the pair counts are combined map-side before they move.
    """
    distinct = df.select(F.col(basket).alias("__b"), F.col(item).alias("__i")).where(F.col("__i").isNotNull() & F.col("__b").isNotNull()).distinct()
    frequent = distinct.groupBy("__i").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") >= min_baskets)
    kept = distinct.join(frequent.select("__i"), "__i", "left_semi")
    left = kept.select("__b", F.col("__i").alias("item_a"))
    right = kept.select("__b", F.col("__i").alias("item_b"))
    pairs = left.join(right, "__b").where(F.col("item_a") < F.col("item_b"))
    counts = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets"))
    return counts.where(F.col("baskets") >= min_baskets)
