"""Approximate answers that stay cheap at any volume: sketches, bounded-error quantiles and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.plans.context import RunContext
from starforge.session import materialize


def _sales(run: RunContext) -> DataFrame:
    return run.silver("crm_sales_details").drop("dwh_create_date")


def approx_distinct_customers_by_month(run: RunContext, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per order month (HyperLogLog++, relative error ``rsd``)."""
    s = _sales(run).where(F.col("sls_cust_id").isNotNull() & F.col("sls_ord_dt").isNotNull())
    return s.groupBy(F.trunc("sls_ord_dt", "month").alias("order_month")).agg(
        F.greatest(F.approx_count_distinct("sls_cust_id", rsd), F.lit(1)).cast("double").alias("approx_customers")
    )


def order_values(run: RunContext) -> DataFrame:
    """One row per order: its value (sum of line sales) and the year of its earliest dated line."""
    s = _sales(run)
    orders = s.groupBy("sls_ord_num").agg(
        F.sum("sls_sales").alias("order_value"), F.min("sls_ord_dt").alias("order_date")
    )
    return orders.where(F.col("order_value").isNotNull() & F.col("order_date").isNotNull()).select(
        F.year("order_date").cast("int").alias("order_year"), "order_value"
    )


def approx_order_value_quantiles(run: RunContext, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of order value per year; rank error at most ``n / accuracy``."""
    pct = F.percentile_approx("order_value", [0.5, 0.9, 0.99], accuracy)
    out = order_values(run).groupBy("order_year").agg(F.count(F.lit(1)).alias("orders"), pct.alias("__q"))
    return out.select(
        "order_year",
        "orders",
        F.col("__q")[0].cast("bigint").alias("p50"),
        F.col("__q")[1].cast("bigint").alias("p90"),
        F.col("__q")[2].cast("bigint").alias("p99"),
    )


def approx_top_products(run: RunContext, min_share_pct: float = 1.0) -> DataFrame:
    """Products on more than ``min_share_pct`` percent of order lines, with their shares.

    Line counts per product are combined map-side, so the counted table has one
    row per product however skewed the lines are; the shares it gives are exact,
    which is within any error bound.
    """
    s = _sales(run).where(F.col("sls_prd_key").isNotNull())
    counts = s.groupBy(F.col("sls_prd_key").alias("product_key")).agg(F.count(F.lit(1)).alias("lines"))
    # One row per product, read twice below: write it once.
    counts = materialize(counts, "product-line-counts")
    total = counts.agg(F.sum("lines")).first()[0]
    if not total:
        return counts.select("product_key", F.lit(None).cast("double").alias("est_share_pct")).limit(0)
    share = F.lit(100.0) * F.col("lines") / F.lit(total)
    return counts.select("product_key", share.alias("est_share_pct")).where(F.col("est_share_pct") > min_share_pct)


def sampled_yearly_sales(run: RunContext, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Yearly revenue estimated from a Bernoulli sample of cleansed lines; one seed gives one answer."""
    s = _sales(run).where(F.col("sls_ord_dt").isNotNull())
    sample = s.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.groupBy(F.year("sls_ord_dt").cast("int").alias("order_year")).agg(
        F.count(F.lit(1)).alias("sampled_lines"),
        (F.coalesce(F.sum("sls_sales"), F.lit(0)) / F.lit(fraction)).cast("double").alias("est_total_sales"),
    )
