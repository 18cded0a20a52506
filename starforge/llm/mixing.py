"""Mixing a corpus to target shares of several properties at once.

The tokens of each combination of properties are one cell. Iterative
proportional fitting scales the cells until the totals by each property meet
its target shares; documents are then sampled so that each cell gives its
weight in tokens.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import discard, materialize

# Broad topics by what their texts mention; the first that matches counts.
TOPICS = {
    "software": r"(?i)\b(?:licen[sc]ed? under|released under|software|source code)\b",
    "contacts": r"[\w.+-]@[\w-]+\.\w|\+\d[\d ()-]{7}",
    "tables": r"(?m)^(?:[^|\n]*\|){3}",
}


def topic_of(text: Column, topics: Mapping[str, str] = TOPICS) -> Column:
    """The first topic whose pattern a text matches, else ``general``."""
    return F.coalesce(*(F.when(text.rlike(pattern), name) for name, pattern in topics.items()), F.lit("general"))


def tempered_shares(cells: DataFrame, column: str, exponent: float) -> DataFrame:
    """``(column, share)``: observed token shares raised to ``exponent``, which lifts small values below 1."""
    sizes = cells.groupBy(column).agg(F.pow(F.sum("tokens"), F.lit(exponent)).alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 1.0
    return sizes.select(column, (F.col("size") / total).alias("share"))


def rake(cells: DataFrame, shares: Mapping[str, DataFrame], tolerance: float = 1e-4, rounds: int = 30) -> DataFrame:
    """``cells`` with ``weight``, their tokens scaled so that the shares by each column meet ``shares``.

    Stops once no value is further than ``tolerance`` from its target before a
    round scales it, or after ``rounds``. Cells whose value has no target get
    weight 0.
    """
    current = materialize(cells.withColumn("weight", F.col("tokens").cast("double")), "mixing-weights")
    for _ in range(rounds):
        scaled = current.withColumn("gap", F.lit(0.0))
        for column, target in shares.items():
            totals = scaled.groupBy(column).agg(F.sum("weight").alias("total"))
            factors = totals.join(target, column, "left").select(column, F.coalesce("share", F.lit(0.0)).alias("share"), "total")
            scaled = scaled.join(factors, column).select(
                *cells.columns,
                F.when(F.col("total") > 0, F.col("weight") * F.col("share") / F.col("total")).otherwise(0.0).alias("weight"),
                F.greatest("gap", F.abs(F.col("share") - F.col("total"))).alias("gap"),
            )
        scaled = materialize(scaled, "mixing-weights")
        discard(current)
        current = scaled
        if (current.agg(F.max("gap")).first()[0] or 0.0) <= tolerance:
            break
    return current.drop("gap")


def sampling_rates(weighted: DataFrame, keep: float) -> DataFrame:
    """``weighted`` with ``probability``: its cells' tokens, sampled by it, have the weights' shares and sum to ``keep`` of all.

    A cell that is too small for its weight is kept whole; the others share
    what it leaves over.
    """
    rate, scale = F.col("weight") / F.col("tokens"), 0.0
    wanted = keep * (weighted.agg(F.sum("tokens")).first()[0] or 0)
    while True:
        full = rate * scale >= 1
        whole, rest = weighted.agg(F.sum(F.when(full, F.col("tokens"))), F.sum(F.when(~full, F.col("weight")))).first()
        raised = (wanted - (whole or 0)) / rest if rest else scale
        if raised <= scale * (1 + 1e-9):
            return weighted.withColumn("probability", F.least(F.lit(1.0), rate * scale))
        scale = raised


def sample_to_targets(
    docs: DataFrame,
    columns: Mapping[str, Column],
    tokens: Column,
    shares: Mapping[str, Mapping[str, float]] | None = None,
    exponent: float = 0.7,
    keep: float = 0.8,
    id_col: str = "doc_id",
    seed: int = 17,
) -> DataFrame:
    """Each document as ``row`` with its values, ``tokens``, sampling ``probability`` and whether it is ``sampled``.

    ``columns`` names the properties to balance. Target shares are those in
    ``shares``, or the observed ones tempered by ``exponent``. ``keep`` is the
    share of all tokens to sample. The choice follows from the id and ``seed``
    alone, so a repeated run takes the same documents and rows that repeat an
    id stay or go together; rows without an id share one draw. A missing value
    counts as the empty string. A document without tokens is never sampled.
    """
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        *(F.coalesce(value.cast("string"), F.lit("")).alias(name) for name, value in columns.items()),
        F.coalesce(tokens, F.lit(0)).cast("bigint").alias("tokens"),
    )
    names = list(columns)
    cells = materialize(rows.where("tokens > 0").groupBy(*names).agg(F.sum("tokens").alias("tokens")), "mixing-cells")
    targets = {}
    for name in names:
        fixed = (shares or {}).get(name)
        if fixed is None:
            targets[name] = materialize(tempered_shares(cells, name, exponent), "mixing-shares")
        else:
            total = sum(fixed.values())
            targets[name] = cells.sparkSession.createDataFrame([(k, v / total) for k, v in fixed.items()], f"`{name}` string, share double")
    rates = materialize(sampling_rates(rake(cells, targets), keep).select(*names, "probability"), "mixing-rates")
    draw = F.shiftrightunsigned(F.xxhash64(F.col("row").getField(id_col), F.lit(seed)), 11) / float(1 << 53)
    chance = F.when(F.col("tokens") > 0, F.coalesce("probability", F.lit(0.0))).otherwise(0.0)
    return (
        rows.join(rates, names, "left")
        .select("row", *names, "tokens", chance.alias("probability"))
        .withColumn("sampled", draw < F.col("probability"))
    )
