"""Sales reports: customer behaviour, product performance and sales trends.

Reports over order lines read the cleansed sales plan; reports over the star
schema read the fact and dimension plans of the same run. Aggregations combine
map-side before any shuffle, so a product or customer holding a large share of
lines is summed where it lies. Windows run only over tables whose size is fixed
by the calendar (months, years) or after a per-group limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.distinct import count_different
from starforge.operators.running import running_sum
from starforge.session import materialize
from starforge.plans import sql_fragments as q
from starforge.plans.context import RunContext
from starforge.plans.gold import GOLD_CTES
from starforge.plans.silver import (
    CLEAN_CUSTOMERS_SQL,
    CLEAN_DEMOGRAPHICS_SQL,
    CLEAN_LOCATIONS_SQL,
    CLEAN_PRODUCTS_SQL,
    CLEAN_SALES_SQL,
)

SALES_CTE = f"WITH s AS ({CLEAN_SALES_SQL})\n"


def _sales(run: RunContext) -> DataFrame:
    return run.silver("crm_sales_details").drop("dwh_create_date")


def _line_count(run: RunContext) -> int:
    """Order lines of the extract; Parquet files tell it without being read."""
    return run.memo("rows:crm_sales_details", run.raw["crm_sales_details"].count)


def _month(col: str):
    return F.trunc(F.col(col), "month")


def _months_between(later, earlier):
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))


# ---------------------------------------------------------------- customers


def customer_sales_summary(run: RunContext) -> DataFrame:
    """Per customer id: orders, lines, units, revenue, first and last order, lifespan, average order value."""
    s = _sales(run).where(F.col("sls_cust_id").isNotNull())
    agg = s.groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        F.countDistinct("sls_ord_num").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("sls_quantity").alias("total_quantity"),
        F.sum("sls_sales").alias("total_sales"),
        F.min("sls_ord_dt").alias("first_order_date"),
        F.max("sls_ord_dt").alias("last_order_date"),
    )
    return agg.select(
        "customer_id",
        "orders",
        "lines",
        "total_quantity",
        "total_sales",
        "first_order_date",
        "last_order_date",
        _months_between(F.col("last_order_date"), F.col("first_order_date")).cast("int").alias("lifespan_months"),
        F.try_divide(F.col("total_sales").cast("double"), F.col("orders")).alias("avg_order_value"),
    )


CUSTOMER_SALES_SUMMARY_SQL = SALES_CTE + """
SELECT customer_id, orders, lines, total_quantity, total_sales, first_order_date, last_order_date,
       CAST(12 * (year(last_order_date) - year(first_order_date)) + month(last_order_date) - month(first_order_date)
            AS INTEGER) AS lifespan_months,
       CASE WHEN orders > 0 THEN CAST(total_sales AS DOUBLE) / orders END AS avg_order_value
FROM (
  SELECT sls_cust_id AS customer_id, count(DISTINCT sls_ord_num) AS orders, count(*) AS lines,
         CAST(sum(sls_quantity) AS BIGINT) AS total_quantity, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
         min(sls_ord_dt) AS first_order_date, max(sls_ord_dt) AS last_order_date
  FROM s WHERE sls_cust_id IS NOT NULL GROUP BY sls_cust_id
) a
"""


def top_n_with_ties(totals: DataFrame, value: str, n: int, rank_name: str, groups: tuple[str, ...] = ()) -> DataFrame:
    """Rows whose ``value`` rank within ``groups`` (1 + number of larger values) is at most ``n``.

    Only the top ``n`` distinct values of each group can hold such a rank, so
    the rows are first counted per distinct value (combined map-side), the
    ``n`` largest distinct values per group are kept (a per-group limit
    applied before the shuffle), and ranks come from the running count over
    those few values. The small table of ranked values is broadcast back to
    the rows, so however many rows tie at the last place, no task has to
    gather or sort them.
    """
    keys = [*groups, value]
    counts = totals.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("__c"))
    by_value = Window.partitionBy(*groups).orderBy(F.col(value).desc())
    top_values = counts.withColumn("__d", F.dense_rank().over(by_value)).where(F.col("__d") <= n)
    # At most n values per group remain, so this window is small.
    larger = F.coalesce(
        F.sum("__c").over(by_value.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    ranked = top_values.select(*keys, (larger + 1).cast("int").alias(rank_name)).where(F.col(rank_name) <= n)
    return totals.join(F.broadcast(ranked), keys)


def top_customers(run: RunContext, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest total revenue, ties at the last place included."""
    s = _sales(run).where(F.col("sls_cust_id").isNotNull())
    totals = s.groupBy(F.col("sls_cust_id").alias("customer_id")).agg(F.sum("sls_sales").alias("total_sales"))
    top = top_n_with_ties(totals.where(F.col("total_sales").isNotNull()), "total_sales", n, "sales_rank")
    return top.select("customer_id", "total_sales", "sales_rank")


TOP_CUSTOMERS_SQL = SALES_CTE + """
SELECT * FROM (
  SELECT customer_id, total_sales, CAST(rank() OVER (ORDER BY total_sales DESC) AS INTEGER) AS sales_rank
  FROM (SELECT sls_cust_id AS customer_id, CAST(sum(sls_sales) AS BIGINT) AS total_sales
        FROM s WHERE sls_cust_id IS NOT NULL GROUP BY sls_cust_id) t
  WHERE total_sales IS NOT NULL
) r WHERE sales_rank <= 10
"""


def _first_orders(run: RunContext) -> DataFrame:
    s = _sales(run).where(F.col("sls_cust_id").isNotNull() & F.col("sls_ord_dt").isNotNull())
    return s.groupBy("sls_cust_id").agg(F.min("sls_ord_dt").alias("first_order_date"))


def new_customers_by_month(run: RunContext) -> DataFrame:
    """Customers whose first order falls in each month."""
    first = _first_orders(run)
    return first.groupBy(_month("first_order_date").alias("first_order_month")).agg(
        F.count(F.lit(1)).alias("new_customers")
    )


NEW_CUSTOMERS_BY_MONTH_SQL = SALES_CTE + """
SELECT CAST(date_trunc('month', f) AS DATE) AS first_order_month, count(*) AS new_customers
FROM (SELECT sls_cust_id, min(sls_ord_dt) AS f FROM s
      WHERE sls_cust_id IS NOT NULL AND sls_ord_dt IS NOT NULL GROUP BY sls_cust_id) x
GROUP BY 1
"""


def cohort_retention(run: RunContext) -> DataFrame:
    """Of customers first ordering in a month, how many order in each later month.

    Lines are reduced to distinct (customer, month) pairs; each customer's
    cohort month is the minimum over its own pairs (a window over at most one
    row per calendar month), so no join back is needed. Every customer is
    active in its cohort month, so the cohort size is the count at month 0,
    read from the small per-cohort table.
    """
    s = _sales(run).where(F.col("sls_cust_id").isNotNull() & F.col("sls_ord_dt").isNotNull())
    active = s.select("sls_cust_id", _month("sls_ord_dt").alias("month")).distinct()
    active = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("sls_cust_id")))
    counts = active.groupBy(
        "cohort_month", _months_between(F.col("month"), F.col("cohort_month")).cast("int").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (F.lit(100.0) * F.col("active_customers") / F.col("cohort_size")).alias("retention_pct"),
    )


COHORT_RETENTION_SQL = SALES_CTE + """
, a AS (SELECT DISTINCT sls_cust_id, CAST(date_trunc('month', sls_ord_dt) AS DATE) AS m FROM s
        WHERE sls_cust_id IS NOT NULL AND sls_ord_dt IS NOT NULL),
c AS (SELECT sls_cust_id, min(m) AS cohort_month FROM a GROUP BY sls_cust_id),
z AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST(12 * (year(a.m) - year(c.cohort_month)) + month(a.m) - month(c.cohort_month) AS INTEGER) AS months_since,
       z.cohort_size, count(*) AS active_customers, 100.0 * count(*) / z.cohort_size AS retention_pct
FROM a JOIN c USING (sls_cust_id) JOIN z USING (cohort_month)
GROUP BY c.cohort_month, months_since, z.cohort_size
"""


def repeat_customer_rate(run: RunContext) -> DataFrame:
    """Per order year, the share of buying customers with two or more orders that year."""
    s = _sales(run).where(F.col("sls_cust_id").isNotNull() & F.col("sls_ord_dt").isNotNull())
    per_customer = (
        s.select(F.year("sls_ord_dt").alias("order_year"), "sls_cust_id", "sls_ord_num")
        .groupBy("order_year", "sls_cust_id")
        .agg(F.countDistinct("sls_ord_num").alias("orders"))
    )
    out = per_customer.groupBy("order_year").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("orders") >= 2, True)).alias("repeat_customers"),
    )
    return out.select(
        F.col("order_year").cast("int"),
        "customers",
        "repeat_customers",
        (F.lit(100.0) * F.col("repeat_customers") / F.col("customers")).alias("repeat_pct"),
    )


REPEAT_CUSTOMER_RATE_SQL = SALES_CTE + """
SELECT CAST(y AS INTEGER) AS order_year, count(*) AS customers, count(*) FILTER (WHERE o >= 2) AS repeat_customers,
       100.0 * count(*) FILTER (WHERE o >= 2) / count(*) AS repeat_pct
FROM (SELECT year(sls_ord_dt) AS y, sls_cust_id, count(DISTINCT sls_ord_num) AS o FROM s
      WHERE sls_cust_id IS NOT NULL AND sls_ord_dt IS NOT NULL GROUP BY 1, 2) x
GROUP BY y
"""

# ---------------------------------------------------------------- orders and fulfilment


def order_summary(run: RunContext) -> DataFrame:
    """One row per order: lines, distinct products, units, revenue, order date, last ship date, customers."""
    lines = _sales(run).select(
        F.col("sls_ord_num").alias("order_number"),
        "sls_prd_key",
        "sls_cust_id",
        F.lit(1).cast("bigint").alias("lines"),
        F.col("sls_quantity").alias("total_quantity"),
        F.col("sls_sales").alias("total_sales"),
        F.col("sls_ord_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("last_ship_date"),
    )
    measures = {name: F.sum(name) for name in ("lines", "total_quantity", "total_sales")}
    measures |= {"order_date": F.min("order_date"), "last_ship_date": F.max("last_ship_date")}
    values = {"distinct_products": "sls_prd_key", "customer_ids": "sls_cust_id"}
    orders = count_different(lines, ["order_number"], values, measures, _line_count(run), small_groups=True)
    return orders.select(
        "order_number", "lines", "distinct_products", "total_quantity", "total_sales", "order_date", "last_ship_date", "customer_ids"
    )


ORDER_SUMMARY_SQL = SALES_CTE + """
SELECT sls_ord_num AS order_number, count(*) AS lines, count(DISTINCT sls_prd_key) AS distinct_products,
       CAST(sum(sls_quantity) AS BIGINT) AS total_quantity, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
       min(sls_ord_dt) AS order_date, max(sls_ship_dt) AS last_ship_date, count(DISTINCT sls_cust_id) AS customer_ids
FROM s GROUP BY sls_ord_num
"""


def shipping_lag_by_month(run: RunContext) -> DataFrame:
    """Per order month: lines, mean and longest days from order to shipment, lines shipped before ordering."""
    s = _sales(run).where(F.col("sls_ord_dt").isNotNull() & F.col("sls_ship_dt").isNotNull())
    lag = F.datediff("sls_ship_dt", "sls_ord_dt")
    return (
        s.select(_month("sls_ord_dt").alias("order_month"), lag.alias("lag"))
        .groupBy("order_month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg("lag").alias("avg_lag_days"),
            F.max("lag").cast("int").alias("max_lag_days"),
            F.count(F.when(F.col("lag") < 0, True)).alias("early_lines"),
        )
    )


SHIPPING_LAG_BY_MONTH_SQL = SALES_CTE + """
SELECT CAST(date_trunc('month', sls_ord_dt) AS DATE) AS order_month, count(*) AS lines,
       avg(sls_ship_dt - sls_ord_dt) AS avg_lag_days, CAST(max(sls_ship_dt - sls_ord_dt) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE sls_ship_dt < sls_ord_dt) AS early_lines
FROM s WHERE sls_ord_dt IS NOT NULL AND sls_ship_dt IS NOT NULL GROUP BY 1
"""


def late_shipments(run: RunContext) -> DataFrame:
    """Order lines shipped after their due date, with the days of delay."""
    s = _sales(run).where(F.col("sls_ship_dt") > F.col("sls_due_dt"))
    return s.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        "sls_ord_dt",
        "sls_ship_dt",
        "sls_due_dt",
        F.datediff("sls_ship_dt", "sls_due_dt").cast("int").alias("days_late"),
    )


LATE_SHIPMENTS_SQL = SALES_CTE + """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_ord_dt, sls_ship_dt, sls_due_dt,
       CAST(sls_ship_dt - sls_due_dt AS INTEGER) AS days_late
FROM s WHERE sls_ship_dt > sls_due_dt
"""

# ---------------------------------------------------------------- trends


def monthly_sales_trend(run: RunContext) -> DataFrame:
    """Per order month: revenue, units, distinct customers, orders and lines."""
    s = _sales(run).where(F.col("sls_ord_dt").isNotNull())
    lines = s.select(
        _month("sls_ord_dt").alias("order_month"),
        "sls_cust_id",
        "sls_ord_num",
        F.col("sls_sales").alias("total_sales"),
        F.col("sls_quantity").alias("total_quantity"),
        F.lit(1).cast("bigint").alias("lines"),
    )
    sums = {name: F.sum(name) for name in ("total_sales", "total_quantity", "lines")}
    months = count_different(lines, ["order_month"], {"orders": "sls_ord_num", "customers": "sls_cust_id"}, sums, _line_count(run))
    return months.select("order_month", "total_sales", "total_quantity", "customers", "orders", "lines")


MONTHLY_SALES_TREND_SQL = SALES_CTE + """
SELECT CAST(date_trunc('month', sls_ord_dt) AS DATE) AS order_month, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
       CAST(sum(sls_quantity) AS BIGINT) AS total_quantity, count(DISTINCT sls_cust_id) AS customers,
       count(DISTINCT sls_ord_num) AS orders, count(*) AS lines
FROM s WHERE sls_ord_dt IS NOT NULL GROUP BY 1
"""


def _yearly_totals(run: RunContext) -> DataFrame:
    s = _sales(run).where(F.col("sls_ord_dt").isNotNull())
    return s.groupBy(F.year("sls_ord_dt").cast("int").alias("order_year")).agg(F.sum("sls_sales").alias("total_sales"))


def yearly_sales_growth(run: RunContext) -> DataFrame:
    """Yearly revenue with the previous calendar year's revenue and the growth rate."""
    years = _yearly_totals(run)
    # One row per calendar year: a window over the whole table is bounded by the calendar.
    w = Window.orderBy("order_year")
    prev = F.when(F.lag("order_year").over(w) == F.col("order_year") - 1, F.lag("total_sales").over(w))
    out = years.withColumn("previous_sales", prev)
    growth = F.when(
        (F.col("previous_sales") != 0) & F.col("total_sales").isNotNull(),
        F.lit(100.0) * (F.col("total_sales") - F.col("previous_sales")) / F.col("previous_sales"),
    )
    return out.select("order_year", "total_sales", "previous_sales", growth.alias("growth_pct"))


YEARLY_SALES_GROWTH_SQL = SALES_CTE + """
, y AS (SELECT CAST(year(sls_ord_dt) AS INTEGER) AS order_year, CAST(sum(sls_sales) AS BIGINT) AS total_sales
        FROM s WHERE sls_ord_dt IS NOT NULL GROUP BY 1)
SELECT y.order_year, y.total_sales, p.total_sales AS previous_sales,
       CASE WHEN p.total_sales <> 0 AND y.total_sales IS NOT NULL
            THEN 100.0 * (y.total_sales - p.total_sales) / p.total_sales END AS growth_pct
FROM y LEFT JOIN y p ON p.order_year = y.order_year - 1
"""


def cumulative_monthly_sales(run: RunContext) -> DataFrame:
    """Monthly revenue with running total, year-to-date total and three-month moving average."""
    s = _sales(run).where(F.col("sls_ord_dt").isNotNull())
    months = s.groupBy(_month("sls_ord_dt").alias("order_month")).agg(
        F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("bigint").alias("month_sales")
    )
    idx = (F.year("order_month") * 12 + F.month("order_month")).alias("__m")
    months = months.select("*", idx)
    # One row per calendar month: bounded by the calendar, so plain windows suffice.
    upto = Window.orderBy("__m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ytd = Window.partitionBy(F.year("order_month")).orderBy("__m").rowsBetween(Window.unboundedPreceding, 0)
    last3 = Window.orderBy("__m").rangeBetween(-2, 0)
    return months.select(
        "order_month",
        "month_sales",
        F.sum("month_sales").over(upto).cast("bigint").alias("running_sales"),
        F.sum("month_sales").over(ytd).cast("bigint").alias("year_to_date"),
        F.avg("month_sales").over(last3).alias("moving_avg_3"),
    )


CUMULATIVE_MONTHLY_SALES_SQL = SALES_CTE + """
, m AS (SELECT CAST(date_trunc('month', sls_ord_dt) AS DATE) AS order_month,
               CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS month_sales
        FROM s WHERE sls_ord_dt IS NOT NULL GROUP BY 1)
SELECT order_month, month_sales,
       CAST(sum(month_sales) OVER (ORDER BY order_month) AS BIGINT) AS running_sales,
       CAST(sum(month_sales) OVER (PARTITION BY year(order_month) ORDER BY order_month) AS BIGINT) AS year_to_date,
       (SELECT avg(b.month_sales) FROM m b
        WHERE year(b.order_month) * 12 + month(b.order_month)
              BETWEEN year(m.order_month) * 12 + month(m.order_month) - 2 AND year(m.order_month) * 12 + month(m.order_month))
         AS moving_avg_3
FROM m
"""

# ---------------------------------------------------------------- products


def _product_years(run: RunContext) -> DataFrame:
    s = _sales(run).where(F.col("sls_prd_key").isNotNull() & F.col("sls_ord_dt").isNotNull())
    return s.groupBy(
        F.col("sls_prd_key").alias("product_key"), F.year("sls_ord_dt").cast("int").alias("order_year")
    ).agg(F.sum("sls_sales").alias("total_sales"))


def product_performance_by_year(run: RunContext) -> DataFrame:
    """Each product's yearly revenue against its own average year and its previous year.

    The windows partition by product after aggregation, so each group holds at
    most one row per calendar year.
    """
    py = _product_years(run)
    per_product = Window.partitionBy("product_key")
    ordered = per_product.orderBy("order_year")
    prev = F.when(F.lag("order_year").over(ordered) == F.col("order_year") - 1, F.lag("total_sales").over(ordered))
    avg = F.avg("total_sales").over(per_product)
    return py.select(
        "product_key",
        "order_year",
        "total_sales",
        avg.alias("avg_sales"),
        (F.col("total_sales") - avg).alias("diff_from_avg"),
        prev.alias("previous_year_sales"),
    )


PRODUCT_PERFORMANCE_BY_YEAR_SQL = SALES_CTE + """
, py AS (SELECT sls_prd_key AS product_key, CAST(year(sls_ord_dt) AS INTEGER) AS order_year,
                CAST(sum(sls_sales) AS BIGINT) AS total_sales
         FROM s WHERE sls_prd_key IS NOT NULL AND sls_ord_dt IS NOT NULL GROUP BY 1, 2)
SELECT a.product_key, a.order_year, a.total_sales,
       avg(a.total_sales) OVER (PARTITION BY a.product_key) AS avg_sales,
       a.total_sales - avg(a.total_sales) OVER (PARTITION BY a.product_key) AS diff_from_avg,
       p.total_sales AS previous_year_sales
FROM py a LEFT JOIN py p ON p.product_key = a.product_key AND p.order_year = a.order_year - 1
"""


def top_products_per_year(run: RunContext, n: int = 10) -> DataFrame:
    """The ``n`` best-selling products of each order year, ties included."""
    py = _product_years(run).where(F.col("total_sales").isNotNull())
    top = top_n_with_ties(py, "total_sales", n, "sales_rank", groups=("order_year",))
    return top.select("order_year", "product_key", "total_sales", "sales_rank")


TOP_PRODUCTS_PER_YEAR_SQL = SALES_CTE + """
SELECT * FROM (
  SELECT order_year, product_key, total_sales,
         CAST(rank() OVER (PARTITION BY order_year ORDER BY total_sales DESC) AS INTEGER) AS sales_rank
  FROM (SELECT CAST(year(sls_ord_dt) AS INTEGER) AS order_year, sls_prd_key AS product_key,
               CAST(sum(sls_sales) AS BIGINT) AS total_sales
        FROM s WHERE sls_prd_key IS NOT NULL AND sls_ord_dt IS NOT NULL GROUP BY 1, 2) t
  WHERE total_sales IS NOT NULL
) r WHERE sales_rank <= 10
"""


def product_revenue_concentration(run: RunContext) -> DataFrame:
    """Each product's revenue share and the cumulative share of all products selling at least as much.

    Tied totals share one cumulative value: the running sum runs over distinct
    totals (largest first) and is joined back on the total.
    """
    s = _sales(run).where(F.col("sls_prd_key").isNotNull())
    totals = (
        s.groupBy(F.col("sls_prd_key").alias("product_key"))
        .agg(F.sum("sls_sales").alias("total_sales"))
        .where(F.col("total_sales").isNotNull())
    )
    # One row per product, read three times below: write it once.
    totals = materialize(totals, "product-totals")
    grand = totals.agg(F.sum("total_sales")).first()[0]
    if not grand:
        return totals.select(
            "product_key", "total_sales", F.lit(None).cast("double").alias("share_pct"),
            F.lit(None).cast("double").alias("cumulative_pct"),
        )
    levels = totals.groupBy("total_sales").agg(F.sum("total_sales").alias("__level_sum"))
    cumulative = running_sum(levels, [F.col("total_sales").desc()], "__level_sum", "__at_least")
    out = totals.join(cumulative.select("total_sales", "__at_least"), "total_sales")
    return out.select(
        "product_key",
        "total_sales",
        (F.lit(100.0) * F.col("total_sales") / F.lit(grand)).alias("share_pct"),
        (F.lit(100.0) * F.col("__at_least") / F.lit(grand)).alias("cumulative_pct"),
    )


PRODUCT_REVENUE_CONCENTRATION_SQL = SALES_CTE + """
, t AS (SELECT sls_prd_key AS product_key, CAST(sum(sls_sales) AS BIGINT) AS total_sales
        FROM s WHERE sls_prd_key IS NOT NULL GROUP BY 1)
SELECT product_key, total_sales, 100.0 * total_sales / (SELECT sum(total_sales) FROM t WHERE total_sales IS NOT NULL)
         AS share_pct,
       100.0 * sum(total_sales) OVER (ORDER BY total_sales DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / (SELECT sum(total_sales) FROM t WHERE total_sales IS NOT NULL) AS cumulative_pct
FROM t WHERE total_sales IS NOT NULL
"""


def product_pair_counts(run: RunContext, min_orders: int = 5) -> DataFrame:
    """Pairs of products bought in the same order, with the number of orders holding both.

    A pair can only reach ``min_orders`` when each of its products does, so
    products in fewer orders are dropped before the self-join (an exact
    prune), and each order's pairs are generated from its distinct products.
    """
    from starforge.operators.basket import co_occurrence_counts

    s = _sales(run).where(F.col("sls_prd_key").isNotNull())
    baskets = s.select(F.col("sls_ord_num").alias("basket"), F.col("sls_prd_key").alias("item"))
    pairs = co_occurrence_counts(baskets, "basket", "item", min_orders)
    return pairs.select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), F.col("baskets").alias("orders")
    )


PRODUCT_PAIR_COUNTS_SQL = SALES_CTE + """
, b AS (SELECT DISTINCT sls_ord_num, sls_prd_key FROM s WHERE sls_prd_key IS NOT NULL)
SELECT x.sls_prd_key AS product_a, y.sls_prd_key AS product_b, count(*) AS orders
FROM b x JOIN b y ON x.sls_ord_num = y.sls_ord_num AND x.sls_prd_key < y.sls_prd_key
GROUP BY 1, 2 HAVING count(*) >= 5
"""


def sales_at_product_version(run: RunContext) -> DataFrame:
    """Each order line with the product version valid on its order date."""
    from starforge.operators.intervals import match_version_at

    s = _sales(run).select("sls_ord_num", "sls_prd_key", "sls_ord_dt", "sls_sales")
    v = run.silver("crm_prd_info").select(
        F.col("prd_key").alias("__vk"), "prd_id", "cat_id", "prd_cost", "prd_start_dt", "prd_end_dt"
    )
    joined = match_version_at(s, v, "sls_prd_key", "sls_ord_dt", "__vk", "prd_start_dt", "prd_end_dt")
    return joined.select("sls_ord_num", "sls_prd_key", "sls_ord_dt", "sls_sales", "prd_id", "cat_id", "prd_cost")


SALES_AT_PRODUCT_VERSION_SQL = f"""
WITH s AS ({CLEAN_SALES_SQL}), p AS ({CLEAN_PRODUCTS_SQL})
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_ord_dt, s.sls_sales, p.prd_id, p.cat_id, p.prd_cost
FROM s LEFT JOIN p ON p.prd_key = s.sls_prd_key AND p.prd_start_dt IS NOT NULL AND p.prd_start_dt <= s.sls_ord_dt
     AND (p.prd_end_dt IS NULL OR p.prd_end_dt > s.sls_ord_dt)
"""


def product_cost_changes(run: RunContext) -> DataFrame:
    """Each product version's cost beside the previous version's, and the change.

    The previous version comes from a range-partitioned global order, so a
    product with very many versions is spread over many tasks.
    """
    from starforge.operators.neighbors import shift_within_keys

    p = run.silver("crm_prd_info").where(F.col("prd_start_dt").isNotNull()).select(
        "cat_id", "prd_key", "prd_start_dt", "prd_cost", "prd_id", "prd_nm", "prd_line"
    )
    order = [
        F.col("prd_start_dt").asc(), F.col("prd_id").asc_nulls_last(), F.col("prd_cost").asc_nulls_last(),
        F.col("prd_nm").asc_nulls_last(), F.col("prd_line").asc_nulls_last(),
    ]
    shifted = shift_within_keys(p, ["cat_id", "prd_key"], order, "prd_cost", "previous_cost", step=-1)
    return shifted.select(
        "cat_id", "prd_key", "prd_start_dt", "prd_cost", "previous_cost",
        (F.col("prd_cost") - F.col("previous_cost")).alias("cost_change"),
    )


PRODUCT_COST_CHANGES_SQL = f"""
SELECT cat_id, prd_key, prd_start_dt, prd_cost, previous_cost, prd_cost - previous_cost AS cost_change FROM (
  SELECT *, lag(prd_cost) OVER (PARTITION BY cat_id, prd_key ORDER BY prd_start_dt, prd_id ASC NULLS LAST,
                                prd_cost ASC NULLS LAST, prd_nm ASC NULLS LAST, prd_line ASC NULLS LAST) AS previous_cost
  FROM ({CLEAN_PRODUCTS_SQL}) p WHERE prd_start_dt IS NOT NULL) x
"""

# ---------------------------------------------------------------- star-schema reports


def _fact_lines(run: RunContext, *product_cols: str) -> DataFrame:
    """The fact's rows without surrogate numbers: each cleansed line once per current product row.

    A line joins every current product row of its product key (or none), just
    as the fact does, so row counts and sums equal the fact's. Surrogate keys
    only relabel dimension rows one-to-one, so reports can join on the natural
    keys and skip the numbering passes. The products, far fewer than the lines,
    are hashed, so no task has to sort its lines in memory.
    """
    from starforge.plans.gold import current_products_with_categories

    sales = run.silver("crm_sales_details").select(
        F.col("sls_ord_num").alias("order_number"),
        "sls_prd_key",
        "sls_cust_id",
        F.col("sls_ord_dt").alias("order_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
    )
    products = current_products_with_categories(run.silver("crm_prd_info"), run.silver("erp_px_cat_g1v2"))
    prod = products.select(F.col("product_key").alias("__pk"), *product_cols).hint("shuffle_hash")
    return sales.join(prod, sales["sls_prd_key"] == prod["__pk"], "left").drop("__pk")


def _fact_with_customers(run: RunContext, *cols: str) -> DataFrame:
    """Fact rows with customer dimension attributes; ``customer_key`` is the matched customer's id."""
    from starforge.plans.gold import integrate_customers

    lines = _fact_lines(run)
    customers = integrate_customers(
        run.silver("crm_cust_info"), run.silver("erp_cust_az12"), run.silver("erp_loc_a101"), ["customer_id", *cols]
    ).withColumnRenamed("customer_id", "customer_key")
    return lines.join(customers, lines["sls_cust_id"] == customers["customer_key"], "left")


def _fact_with_products(run: RunContext, *cols: str) -> DataFrame:
    """Fact rows with the attributes of the product row each was matched to."""
    return _fact_lines(run, *cols)


def sales_by_country_year(run: RunContext) -> DataFrame:
    """Total sales and order lines by customer country and order year; NULL groups kept."""
    f = _fact_with_customers(run, "country")
    return f.groupBy("country", F.year("order_date").cast("int").alias("order_year")).agg(
        F.sum("sales_amount").alias("total_sales"), F.count(F.lit(1)).alias("order_lines")
    )


SALES_BY_COUNTRY_YEAR_SQL = GOLD_CTES + """
SELECT c.country, CAST(year(f.order_date) AS INTEGER) AS order_year, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       count(*) AS order_lines
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY 1, 2
"""


def sales_by_age_band(run: RunContext) -> DataFrame:
    """Revenue, buying customers and lines by the customer's ten-year age band at order time."""
    f = _fact_with_customers(run, "birthdate")
    o, b = F.col("order_date"), F.col("birthdate")
    before_birthday = (F.month(o) < F.month(b)) | ((F.month(o) == F.month(b)) & (F.dayofmonth(o) < F.dayofmonth(b)))
    age = F.year(o) - F.year(b) - F.when(before_birthday, 1).otherwise(0)
    band = (F.floor(age / 10) * 10).cast("int")
    return f.groupBy(band.alias("age_band")).agg(
        F.sum("sales_amount").alias("total_sales"),
        F.countDistinct("customer_key").alias("customers"),
        F.count(F.lit(1)).alias("lines"),
    )


SALES_BY_AGE_BAND_SQL = GOLD_CTES + """
SELECT CAST(floor(age / 10.0) * 10 AS INTEGER) AS age_band, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT customer_key) AS customers, count(*) AS lines
FROM (
  SELECT f.*, year(f.order_date) - year(c.birthdate)
           - CASE WHEN month(f.order_date) < month(c.birthdate)
                    OR (month(f.order_date) = month(c.birthdate) AND day(f.order_date) < day(c.birthdate))
                  THEN 1 ELSE 0 END AS age
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
) x GROUP BY 1
"""


def sales_by_gender_marital(run: RunContext) -> DataFrame:
    """Revenue, buying customers and lines by resolved gender and marital status."""
    f = _fact_with_customers(run, "gender", "marital_status")
    return f.groupBy("gender", "marital_status").agg(
        F.sum("sales_amount").alias("total_sales"),
        F.countDistinct("customer_key").alias("customers"),
        F.count(F.lit(1)).alias("lines"),
    )


SALES_BY_GENDER_MARITAL_SQL = GOLD_CTES + """
SELECT c.gender, c.marital_status, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT f.customer_key) AS customers, count(*) AS lines
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY 1, 2
"""


def category_sales_share(run: RunContext) -> DataFrame:
    """Each category's revenue and its share of all fact revenue."""
    f = _fact_with_products(run, "category")
    cats = f.groupBy("category").agg(F.sum("sales_amount").alias("total_sales"))
    # One row per category of a fixed list: a window over the whole result is bounded.
    share = F.lit(100.0) * F.col("total_sales") / F.sum("total_sales").over(Window.partitionBy())
    return cats.select("category", "total_sales", share.alias("share_pct"))


CATEGORY_SALES_SHARE_SQL = GOLD_CTES + """
SELECT category, total_sales, 100.0 * total_sales / sum(total_sales) OVER () AS share_pct
FROM (SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
      FROM fact_sales f LEFT JOIN dim_products p ON f.product_number = p.product_number GROUP BY 1) c
"""


def product_line_sales(run: RunContext) -> DataFrame:
    """Revenue, units, orders and lines by product line and order year."""
    f = _fact_with_products(run, "product_line").select(
        "product_line",
        F.year("order_date").cast("int").alias("order_year"),
        "order_number",
        F.col("sales_amount").alias("total_sales"),
        F.col("quantity").alias("total_quantity"),
        F.lit(1).cast("bigint").alias("lines"),
    )
    sums = {name: F.sum(name) for name in ("total_sales", "total_quantity", "lines")}
    counted = count_different(f, ["product_line", "order_year"], {"orders": "order_number"}, sums, _line_count(run))
    return counted.select("product_line", "order_year", "total_sales", "total_quantity", "orders", "lines")


PRODUCT_LINE_SALES_SQL = GOLD_CTES + """
SELECT p.product_line, CAST(year(f.order_date) AS INTEGER) AS order_year, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity, count(DISTINCT f.order_number) AS orders, count(*) AS lines
FROM fact_sales f LEFT JOIN dim_products p ON f.product_number = p.product_number
GROUP BY 1, 2
"""

PIVOT_YEARS = list(range(2018, 2027))


def category_year_pivot(run: RunContext, years: list[int] = PIVOT_YEARS) -> DataFrame:
    """Fact revenue with one row per category and one column per order year, plus all years."""
    f = _fact_with_products(run, "category").withColumn("__y", F.year("order_date"))
    cols = [F.sum(F.when(F.col("__y") == y, F.col("sales_amount"))).alias(f"sales_{y}") for y in years]
    return f.groupBy("category").agg(*cols, F.sum("sales_amount").alias("all_years"))


CATEGORY_YEAR_PIVOT_SQL = GOLD_CTES + """
SELECT p.category,
""" + ",\n".join(
    f"       CAST(sum(f.sales_amount) FILTER (WHERE year(f.order_date) = {y}) AS BIGINT) AS sales_{y}" for y in PIVOT_YEARS
) + """,
       CAST(sum(f.sales_amount) AS BIGINT) AS all_years
FROM fact_sales f LEFT JOIN dim_products p ON f.product_number = p.product_number
GROUP BY 1
"""


def sales_rollup(run: RunContext) -> DataFrame:
    """Revenue and lines by category, product line and year, with subtotals and a grand total.

    Lines are summed to the finest level first, so only its few rows are copied for each level.
    """
    f = _fact_with_products(run, "category", "product_line").withColumn(
        "order_year", F.year("order_date").cast("int")
    )
    levels = ["category", "product_line", "order_year"]
    finest = f.groupBy(*levels).agg(F.sum("sales_amount").alias("sales"), F.count(F.lit(1)).alias("lines"))
    rolled = finest.rollup(*levels).agg(
        F.sum("sales").alias("total_sales"), F.sum("lines").alias("lines"), F.grouping_id().alias("__g")
    )
    level = F.when(F.col("__g") == 0, 0).when(F.col("__g") == 1, 1).when(F.col("__g") == 3, 2).otherwise(3)
    return rolled.select(
        "category", "product_line", "order_year", level.cast("int").alias("level"), "total_sales", "lines"
    )


SALES_ROLLUP_SQL = GOLD_CTES + """
SELECT category, product_line, order_year,
       CAST(CASE grouping(category, product_line, order_year) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END
            AS INTEGER) AS level,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, count(*) AS lines
FROM (SELECT p.category, p.product_line, CAST(year(f.order_date) AS INTEGER) AS order_year, f.sales_amount
      FROM fact_sales f LEFT JOIN dim_products p ON f.product_number = p.product_number) x
GROUP BY ROLLUP (category, product_line, order_year)
"""


def product_margin_by_category(run: RunContext) -> DataFrame:
    """Revenue, cost of goods at current product cost, and margin by category."""
    f = _fact_with_products(run, "category", "product_cost")
    cost = F.when(F.col("quantity").isNotNull() & F.col("product_cost").isNotNull(), F.col("quantity") * F.col("product_cost"))
    agg = f.groupBy("category").agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("total_sales"),
        F.coalesce(F.sum(cost), F.lit(0)).cast("bigint").alias("total_cost"),
    )
    return agg.select("category", "total_sales", "total_cost", (F.col("total_sales") - F.col("total_cost")).alias("margin"))


PRODUCT_MARGIN_BY_CATEGORY_SQL = GOLD_CTES + """
SELECT category, total_sales, total_cost, total_sales - total_cost AS margin FROM (
  SELECT p.category, CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales,
         CAST(coalesce(sum(f.quantity * p.product_cost), 0) AS BIGINT) AS total_cost
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_number = p.product_number GROUP BY 1) x
"""

# ---------------------------------------------------------------- customer sources


def customer_source_coverage(run: RunContext) -> DataFrame:
    """How many cleansed customers are found in ERP demographics, ERP locations, both or neither."""
    demo = run.silver("erp_cust_az12").select(F.col("cid").alias("__d")).where("__d IS NOT NULL").distinct()
    loc = run.silver("erp_loc_a101").select(F.col("cid").alias("__l")).where("__l IS NOT NULL").distinct()
    c = run.silver("crm_cust_info").select("cst_key")
    flagged = c.join(demo, c["cst_key"] == demo["__d"], "left").join(loc, c["cst_key"] == loc["__l"], "left")
    return flagged.groupBy(
        F.col("__d").isNotNull().alias("has_demographics"), F.col("__l").isNotNull().alias("has_location")
    ).agg(F.count(F.lit(1)).alias("customers"))


CUSTOMER_SOURCE_COVERAGE_SQL = f"""
WITH c AS ({CLEAN_CUSTOMERS_SQL}), d AS ({CLEAN_DEMOGRAPHICS_SQL}), l AS ({CLEAN_LOCATIONS_SQL})
SELECT EXISTS (SELECT 1 FROM d WHERE d.cid = c.cst_key) AS has_demographics,
       EXISTS (SELECT 1 FROM l WHERE l.cid = c.cst_key) AS has_location, count(*) AS customers
FROM c GROUP BY 1, 2
"""


def margin_at_version_cost(run: RunContext) -> DataFrame:
    """Revenue, cost of goods at the cost valid on each order date, and margin by category id and year.

    Each line is costed with the product version whose ``[start, end)`` holds
    its order date, instead of the current cost. A line matching versions
    under two category ids counts under both; a line with no valid version
    falls in the NULL category with no cost.
    """
    from starforge.operators.intervals import match_version_at

    s = run.silver("crm_sales_details").select("sls_prd_key", "sls_ord_dt", "sls_sales", "sls_quantity")
    v = run.silver("crm_prd_info").select(
        F.col("prd_key").alias("__vk"), "cat_id", "prd_cost", "prd_start_dt", "prd_end_dt"
    )
    lines = match_version_at(s, v, "sls_prd_key", "sls_ord_dt", "__vk", "prd_start_dt", "prd_end_dt")
    cost = F.when(F.col("sls_quantity").isNotNull() & F.col("prd_cost").isNotNull(), F.col("sls_quantity") * F.col("prd_cost"))
    agg = lines.groupBy("cat_id", F.year("sls_ord_dt").cast("int").alias("order_year")).agg(
        F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("bigint").alias("total_sales"),
        F.coalesce(F.sum(cost), F.lit(0)).cast("bigint").alias("total_cost"),
        F.count(F.lit(1)).alias("lines"),
    )
    return agg.select(
        "cat_id", "order_year", "total_sales", "total_cost", (F.col("total_sales") - F.col("total_cost")).alias("margin"), "lines"
    )


MARGIN_AT_VERSION_COST_SQL = f"""
WITH s AS ({CLEAN_SALES_SQL}), p AS ({CLEAN_PRODUCTS_SQL})
SELECT cat_id, order_year, total_sales, total_cost, total_sales - total_cost AS margin, lines FROM (
  SELECT p.cat_id, CAST(year(s.sls_ord_dt) AS INTEGER) AS order_year,
         CAST(coalesce(sum(s.sls_sales), 0) AS BIGINT) AS total_sales,
         CAST(coalesce(sum(s.sls_quantity * p.prd_cost), 0) AS BIGINT) AS total_cost, count(*) AS lines
  FROM s LEFT JOIN p ON p.prd_key = s.sls_prd_key AND p.prd_start_dt IS NOT NULL AND p.prd_start_dt <= s.sls_ord_dt
       AND (p.prd_end_dt IS NULL OR p.prd_end_dt > s.sls_ord_dt)
  GROUP BY 1, 2) x
"""


def customer_churn_by_year(run: RunContext) -> DataFrame:
    """Per order year: buying customers, how many buy again the next year, and the churn rate.

    A year is reported when the following calendar year has sales, so the
    last year of the data is not mistaken for a year everyone left. Buyers
    are reduced to distinct (customer, year) pairs before the self-join, so a
    customer with many lines costs one row per year.
    """
    dated = _sales(run).where(F.col("sls_ord_dt").isNotNull())
    # One pass over the lines: distinct (customer, year) pairs, lines without a customer included.
    pairs = dated.select("sls_cust_id", F.year("sls_ord_dt").cast("int").alias("order_year")).distinct()
    active = pairs.where(F.col("sls_cust_id").isNotNull())
    following = active.select("sls_cust_id", (F.col("order_year") - 1).alias("order_year"), F.lit(True).alias("__again"))
    years_with_sales = pairs.select((F.col("order_year") - 1).alias("order_year")).distinct()
    flagged = active.join(following, ["sls_cust_id", "order_year"], "left").join(years_with_sales, "order_year", "left_semi")
    out = flagged.groupBy("order_year").agg(
        F.count(F.lit(1)).alias("customers"), F.count("__again").alias("retained_customers")
    )
    return out.select(
        "order_year",
        "customers",
        "retained_customers",
        (F.col("customers") - F.col("retained_customers")).alias("churned_customers"),
        (F.lit(100.0) * (F.col("customers") - F.col("retained_customers")) / F.col("customers")).alias("churn_pct"),
    )


CUSTOMER_CHURN_BY_YEAR_SQL = SALES_CTE + """
, a AS (SELECT DISTINCT sls_cust_id, CAST(year(sls_ord_dt) AS INTEGER) AS y FROM s
        WHERE sls_cust_id IS NOT NULL AND sls_ord_dt IS NOT NULL),
n AS (SELECT DISTINCT CAST(year(sls_ord_dt) AS INTEGER) AS y FROM s WHERE sls_ord_dt IS NOT NULL)
SELECT a.y AS order_year, count(*) AS customers, count(b.sls_cust_id) AS retained_customers,
       count(*) - count(b.sls_cust_id) AS churned_customers,
       100.0 * (count(*) - count(b.sls_cust_id)) / count(*) AS churn_pct
FROM a LEFT JOIN a b ON b.sls_cust_id = a.sls_cust_id AND b.y = a.y + 1
WHERE a.y + 1 IN (SELECT y FROM n)
GROUP BY a.y
"""


# ---------------------------------------------------------------- lifetime value, all products, layers


def customer_lifetime_value(run: RunContext) -> DataFrame:
    """Each customer's projected revenue: average order value times the orders expected over its lifespan.

    A customer is expected to stay for its own lifespan or the mean of all
    customers, whichever is longer, and to go on ordering as often as so far.
    """
    customers = materialize(customer_sales_summary(run).select("customer_id", "orders", "avg_order_value", "lifespan_months"), "customer-summary")
    mean = customers.agg(F.avg("lifespan_months")).first()[0]
    lifespan, orders = F.col("lifespan_months"), F.col("orders")
    stay = F.greatest(F.lit(mean).cast("double"), lifespan.cast("double"))
    expected = F.when((orders == 0) | lifespan.isNull(), None).when(lifespan == 0, orders.cast("double")).otherwise(1 + (orders - 1) * stay / lifespan)
    return customers.select(
        "customer_id", "orders", "avg_order_value", "lifespan_months", expected.alias("expected_orders"), (F.col("avg_order_value") * expected).alias("lifetime_value")
    )


CUSTOMER_LIFETIME_VALUE_SQL = f"""
SELECT customer_id, orders, avg_order_value, lifespan_months, expected_orders, avg_order_value * expected_orders AS lifetime_value
FROM (SELECT *, CASE WHEN orders = 0 OR lifespan_months IS NULL THEN NULL WHEN lifespan_months = 0 THEN CAST(orders AS DOUBLE)
                     ELSE 1 + (orders - 1) * greatest(avg(lifespan_months) OVER (), lifespan_months) / lifespan_months END AS expected_orders
      FROM ({CUSTOMER_SALES_SUMMARY_SQL}) c) e
"""


def product_sales_summary(run: RunContext) -> DataFrame:
    """Every product's sales over all years, whether the catalogue or only the order lines know it, also without any sale."""
    from starforge.functions import product_code_of

    catalogue = run.raw["crm_prd_info"].select(product_code_of(F.col("prd_key")).alias("product_key")).where("product_key IS NOT NULL").distinct()
    lines = _sales(run).where(F.col("sls_prd_key").isNotNull()).select(
        F.col("sls_prd_key").alias("product_key"),
        "sls_ord_num",
        "sls_cust_id",
        F.lit(1).cast("bigint").alias("lines"),
        F.col("sls_quantity").alias("total_quantity"),
        F.col("sls_sales").alias("total_sales"),
        F.col("sls_ord_dt").alias("first_sale_date"),
        F.col("sls_ord_dt").alias("last_sale_date"),
    )
    measures = {name: F.sum(name) for name in ("lines", "total_quantity", "total_sales")}
    measures |= {"first_sale_date": F.min("first_sale_date"), "last_sale_date": F.max("last_sale_date")}
    sales = count_different(lines, ["product_key"], {"orders": "sls_ord_num", "customers": "sls_cust_id"}, measures, _line_count(run))
    joined = catalogue.withColumn("in_catalogue", F.lit(True)).join(sales, "product_key", "full")
    return joined.select(
        "product_key",
        F.coalesce("in_catalogue", F.lit(False)).alias("in_catalogue"),
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("lines", "orders", "customers")),
        "total_quantity",
        "total_sales",
        "first_sale_date",
        "last_sale_date",
    )


PRODUCT_SALES_SUMMARY_SQL = SALES_CTE + f"""
, p AS (SELECT DISTINCT prd_key AS product_key FROM ({CLEAN_PRODUCTS_SQL}) v WHERE prd_key IS NOT NULL),
t AS (SELECT sls_prd_key AS product_key, count(*) AS lines, count(DISTINCT sls_ord_num) AS orders, count(DISTINCT sls_cust_id) AS customers,
             CAST(sum(sls_quantity) AS BIGINT) AS total_quantity, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
             min(sls_ord_dt) AS first_sale_date, max(sls_ord_dt) AS last_sale_date
      FROM s WHERE sls_prd_key IS NOT NULL GROUP BY 1)
SELECT coalesce(p.product_key, t.product_key) AS product_key, p.product_key IS NOT NULL AS in_catalogue, coalesce(lines, 0) AS lines,
       coalesce(orders, 0) AS orders, coalesce(customers, 0) AS customers, total_quantity, total_sales, first_sale_date, last_sale_date
FROM p FULL JOIN t ON p.product_key = t.product_key
"""


def sales_layer_reconciliation(run: RunContext) -> DataFrame:
    """Lines and revenue per order year in the raw extract, after cleansing and in the fact, with what each step changes.

    Every layer is reduced to its years first; those few rows are put side by side.
    """
    from starforge.functions import parse_compact_date, parse_whole_number

    raw = run.raw["crm_sales_details"].select(parse_compact_date(F.col("sls_ord_dt")).alias("day"), parse_whole_number(F.col("sls_sales")).alias("raw_sales"))
    cleansed = _sales(run).select(F.col("sls_ord_dt").alias("day"), F.col("sls_sales").alias("repaired_sales"), F.lit(1).alias("lines"))
    fact = _fact_lines(run).select(F.col("order_date").alias("day"), F.col("sales_amount").alias("fact_sales"), F.lit(1).alias("fact_lines"))
    measures = ("lines", "raw_sales", "repaired_sales", "fact_lines", "fact_sales")

    def by_year(layer: DataFrame) -> DataFrame:
        sums = [F.sum(m).alias(m) for m in layer.columns[1:]]
        return layer.groupBy(F.year("day").alias("order_year")).agg(*sums)

    years = by_year(raw).unionByName(by_year(cleansed), True).unionByName(by_year(fact), True).groupBy("order_year")
    return years.agg(*(F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in measures)).select(
        "order_year",
        *measures,
        (F.col("repaired_sales") - F.col("raw_sales")).alias("repair_change"),
        (F.col("fact_sales") - F.col("repaired_sales")).alias("match_change"),
    )


SALES_LAYER_RECONCILIATION_SQL = GOLD_CTES + f"""
, r AS (SELECT year({q.compact_date('sls_ord_dt')}) AS y, sum({q.whole_number('sls_sales')}) AS raw_sales FROM crm_sales_details GROUP BY 1),
c AS (SELECT year(sls_ord_dt) AS y, count(*) AS lines, sum(sls_sales) AS repaired_sales FROM silver_sales GROUP BY 1),
f AS (SELECT year(order_date) AS y, count(*) AS fact_lines, sum(sales_amount) AS fact_sales FROM fact_sales GROUP BY 1)
SELECT CAST(c.y AS INTEGER) AS order_year, lines, CAST(coalesce(raw_sales, 0) AS BIGINT) AS raw_sales,
       CAST(coalesce(repaired_sales, 0) AS BIGINT) AS repaired_sales, fact_lines, CAST(coalesce(fact_sales, 0) AS BIGINT) AS fact_sales,
       CAST(coalesce(repaired_sales, 0) - coalesce(raw_sales, 0) AS BIGINT) AS repair_change,
       CAST(coalesce(fact_sales, 0) - coalesce(repaired_sales, 0) AS BIGINT) AS match_change
FROM c JOIN r ON c.y IS NOT DISTINCT FROM r.y JOIN f ON c.y IS NOT DISTINCT FROM f.y
"""
