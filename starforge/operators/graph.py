"""Connected components of a link table in a logarithmic number of rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import discard, materialize


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Each linked node with the smallest node it reaches, as ``(node, component)``.

    ``links`` holds undirected pairs of any one orderable type; pairs with a
    NULL and links of a node to itself are ignored, so nodes without another
    link are absent from the result.

    Every round rewires the links towards smaller nodes twice: first each node
    hands its larger neighbours to its smallest neighbour, then its smaller
    ones. Paths halve with each round, so a chain of a thousand nodes needs
    about ten. A round is grouped minimums (combined before the shuffle) joined
    back to the links, so a node with very many links is one skewed join key
    that adaptive execution splits, never a collected group. Each round's links
    are written to the checkpoint folder and the previous round's removed.
    """
    a, b = F.col(left), F.col(right)
    current = materialize(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(a.isNotNull() & b.isNotNull() & (F.col("high") != F.col("low")))
        .distinct(),
        "links",
    )
    state = _fingerprint(current)
    while state[0]:
        rewired = materialize(_lower_small(_lower_large(current)), "links")
        before, state = state, _fingerprint(rewired)
        discard(current)
        current = rewired
        if state == before:
            break
    roots = current.select(F.col("low").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def _lower_large(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.select(F.col("low").alias("node"), F.col("low").alias("other")).unionByName(
        links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    )
    smallest = both.groupBy(F.col("node").alias("low")).agg(F.min("other").alias("smallest"))
    return links.join(smallest, "low").select("high", F.col("smallest").alias("low")).distinct()


def _lower_small(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("smallest"))
    moved = links.join(smallest, "high").where(F.col("low") != F.col("smallest"))
    return (
        moved.select(F.col("low").alias("high"), F.col("smallest").alias("low"))
        .unionByName(smallest.select("high", F.col("smallest").alias("low")))
        .distinct()
    )


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and an order-free checksum: equal for equal sets of links."""
    checksum = F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))
    return tuple(links.agg(F.count(F.lit(1)), checksum).first())
