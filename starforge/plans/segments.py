"""Customer segments by recency, frequency and monetary value (RFM).

Each measure is scored 1 to 5 by its quintile among customers. Quintile
boundaries come from one approximate-percentile aggregation (bounded rank
error), so scoring needs no global sort of the customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.plans.context import RunContext
from starforge.session import materialize

QUINTILES = [0.2, 0.4, 0.6, 0.8]

# Segment rules, checked in order, on (r, f) scores.
SEGMENT_RULES = [
    ("Champions", "r >= 4 AND f >= 4"),
    ("Loyal", "r >= 3 AND f >= 4"),
    ("Potential loyalists", "r >= 4 AND f >= 2"),
    ("New customers", "r >= 4"),
    ("At risk", "r <= 2 AND f >= 3"),
    ("Hibernating", "r <= 2"),
]
DEFAULT_SEGMENT = "Needs attention"


def rfm_measures(run: RunContext) -> DataFrame:
    """Per customer id: days since the last order (relative to the day after the data's last order), orders, revenue.

    The per-customer table is written once to the checkpoint folder; the
    reference date and the score boundaries are then small aggregations over
    it, so the order lines are read and cleansed a single time.
    """
    s = run.silver("crm_sales_details").where(F.col("sls_cust_id").isNotNull() & F.col("sls_ord_dt").isNotNull())
    per_customer = s.groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        F.max("sls_ord_dt").alias("last_order_date"),
        F.countDistinct("sls_ord_num").alias("frequency"),
        F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("bigint").alias("monetary"),
    )
    per_customer = materialize(per_customer, "rfm-measures")
    reference = per_customer.agg(F.date_add(F.max("last_order_date"), 1)).first()[0]
    return per_customer.withColumn("recency_days", F.datediff(F.lit(reference), F.col("last_order_date")))


def _score(col: Column, bounds: list, higher_is_better: bool = True) -> Column:
    """1..5 from the number of quintile boundaries the value exceeds."""
    above = sum((F.when(col > F.lit(b), 1).otherwise(0) for b in bounds), F.lit(0))
    score = above + 1
    return score if higher_is_better else F.lit(6) - score


def customer_rfm_segments(run: RunContext) -> DataFrame:
    """Customers with RFM scores (1 to 5, 5 best) and a behaviour segment."""
    m = rfm_measures(run)
    bounds = m.agg(
        F.percentile_approx("recency_days", QUINTILES, 10000).alias("r"),
        F.percentile_approx("frequency", QUINTILES, 10000).alias("f"),
        F.percentile_approx("monetary", QUINTILES, 10000).alias("m"),
    ).first()
    if bounds is None or bounds["r"] is None:
        bounds = {"r": [], "f": [], "m": []}
    # Recency: fewer days is better; a value at or below a boundary stays in the lower bucket.
    scored = m.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        "last_order_date",
        _score(F.col("recency_days"), bounds["r"], higher_is_better=False).cast("int").alias("r"),
        _score(F.col("frequency"), bounds["f"]).cast("int").alias("f"),
        _score(F.col("monetary"), bounds["m"]).cast("int").alias("m"),
    )
    segment = None
    for name, rule in SEGMENT_RULES:
        segment = F.when(F.expr(rule), F.lit(name)) if segment is None else segment.when(F.expr(rule), F.lit(name))
    segment = segment.otherwise(F.lit(DEFAULT_SEGMENT))
    return scored.select(
        "customer_id",
        "last_order_date",
        "recency_days",
        "frequency",
        "monetary",
        F.col("r").alias("r_score"),
        F.col("f").alias("f_score"),
        F.col("m").alias("m_score"),
        F.concat(F.col("r").cast("string"), F.col("f").cast("string"), F.col("m").cast("string")).alias("rfm_score"),
        segment.alias("segment"),
    )
