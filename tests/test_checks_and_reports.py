"""Quality checks, previews and reports against their DuckDB statements, plus their laws."""

import pytest
from pyspark.sql import functions as F

from starforge.plans import identity, profiling, quality, refresh, reports
from tests.helpers import assert_matches_sql


def _cases(module):
    for name in sorted(dir(module)):
        if name.endswith("_SQL") and not name.startswith("_") and hasattr(module, name[:-4].lower()):
            yield module, name[:-4].lower(), getattr(module, name)


CASES = [*_cases(quality), *_cases(reports), *_cases(profiling), *_cases(identity)]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_duckdb(odd_run, odd_duck, module, name, sql):
    assert_matches_sql(getattr(module, name)(odd_run), odd_duck, sql)


def test_checks_find_seeded_faults(odd_run):
    for name in ("raw_customer_key_check", "orphan_sales", "orphan_demographics", "orphan_locations",
                 "fact_foreign_key_check", "unparseable_create_dates", "product_validity_order_check",
                 "compact_order_date_check", "sales_date_sequence_check", "sales_measure_check"):
        assert getattr(quality, name)(odd_run).count() > 0, name


def test_suite_counts_equal_the_checks(spark, odd_dir, odd_run):
    from starforge.plans.context import RunContext

    own = RunContext.from_session(spark, odd_dir)
    suite = {r.check_name: (r.violations, r.passed) for r in refresh.quality_check_suite(own).collect()}
    assert set(suite) == set(refresh.CHECKS)
    for name, check in refresh.CHECKS.items():
        n = check(odd_run).count()
        assert suite[name] == (n, n == 0)


def test_orphans_ignore_nulls_on_both_sides(spark):
    from starforge.operators.orphans import find_orphans

    left = spark.createDataFrame([(1,), (2,), (None,)], "k bigint")
    right = spark.createDataFrame([(1,), (None,)], "k bigint")
    assert [r.k for r in find_orphans(left, F.col("k"), right, F.col("k")).collect()] == [2]


def test_report_laws(odd_run):
    fact = odd_run.fact_sales()
    n, total = fact.agg(F.count(F.lit(1)), F.sum("sales_amount")).first()
    by_country = reports.sales_by_country_year(odd_run).agg(F.sum("order_lines"), F.sum("total_sales")).first()
    assert tuple(by_country) == (n, total)
    rollup = reports.sales_rollup(odd_run).groupBy("level").agg(F.sum("lines").alias("l")).collect()
    assert {r.level: r.l for r in rollup} == {0: n, 1: n, 2: n, 3: n}
    share = reports.category_sales_share(odd_run).agg(F.sum("share_pct")).first()[0]
    assert abs(share - 100.0) < 1e-6
    conc = reports.product_revenue_concentration(odd_run)
    smallest = conc.orderBy("total_sales").first()
    assert abs(smallest.cumulative_pct - 100.0) < 1e-6
    trend = reports.monthly_sales_trend(odd_run).agg(F.sum("lines")).first()[0]
    dated = odd_run.silver("crm_sales_details").where(F.col("sls_ord_dt").isNotNull()).count()
    assert trend == dated


def test_top_customers_keeps_ties(spark):
    from starforge.plans.reports import top_n_with_ties

    totals = spark.createDataFrame([(i, v) for i, v in enumerate([50, 40, 40, 30, 30, 30, 10])], "customer_id int, total_sales bigint")
    got = sorted((r.customer_id, r.sales_rank) for r in top_n_with_ties(totals, "total_sales", 4, "sales_rank").collect())
    assert got == [(0, 1), (1, 2), (2, 2), (3, 4), (4, 4), (5, 4)]


def test_top_n_per_group_matches_rank(spark):
    from pyspark.sql import Window

    from starforge.plans.reports import top_n_with_ties

    # Made-up totals: group 1 has a large tie at the cut, group 2 has fewer rows than n.
    rows = [(1, i, 100 if i < 3 else 50) for i in range(40)] + [(2, i, i % 3) for i in range(4)] + [(3, 0, None)]
    df = spark.createDataFrame(rows, "g int, item int, v bigint")
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    want = sorted(
        tuple(r) for r in df.where("v IS NOT NULL").withColumn("r", F.rank().over(w)).where("r <= 5").collect()
    )
    got = sorted(tuple(r) for r in top_n_with_ties(df, "v", 5, "r", groups=("g",)).select("g", "item", "v", "r").collect())
    assert got == want


def test_pair_counts_match_brute_force(odd_run):
    sales = odd_run.silver("crm_sales_details").where(F.col("sls_prd_key").isNotNull())
    baskets = {}
    for r in sales.select("sls_ord_num", "sls_prd_key").collect():
        if r.sls_ord_num is None:
            continue  # lines without an order number belong to no order
        baskets.setdefault(r.sls_ord_num, set()).add(r.sls_prd_key)
    counts = {}
    for items in baskets.values():
        items = sorted(items)
        for i, a in enumerate(items):
            for b in items[i + 1:]:
                counts[(a, b)] = counts.get((a, b), 0) + 1
    want = {k: v for k, v in counts.items() if v >= 5}
    got = {(r.product_a, r.product_b): r.orders for r in reports.product_pair_counts(odd_run).collect()}
    assert got == want
