"""Approximate answers against exact ones, forecast against least squares, segments against their rules."""

import numpy as np
from pyspark.sql import functions as F

from starforge.plans import estimates, forecast, profiling, reports, segments


def test_distinct_customers_within_five_percent(odd_run):
    exact = {r.order_month: r.customers for r in reports.monthly_sales_trend(odd_run).collect()}
    for r in estimates.approx_distinct_customers_by_month(odd_run).collect():
        assert r.approx_customers >= 1
        assert abs(r.approx_customers - exact[r.order_month]) <= 0.05 * exact[r.order_month]


def test_quantiles_within_rank_error(odd_run):
    values = {}
    for r in estimates.order_values(odd_run).collect():
        values.setdefault(r.order_year, []).append(r.order_value)
    for r in estimates.approx_order_value_quantiles(odd_run).collect():
        vals = sorted(values[r.order_year])
        n = len(vals)
        assert r.orders == n and r.p50 <= r.p90 <= r.p99
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = int(np.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(k - target) <= 0.01 * n for k in ranks)


def test_heavy_hitters(odd_run):
    s = odd_run.silver("crm_sales_details").where(F.col("sls_prd_key").isNotNull())
    total = s.count()
    true = {r.sls_prd_key: 100.0 * r["count"] / total for r in s.groupBy("sls_prd_key").count().collect()}
    got = {r.product_key: r.est_share_pct for r in estimates.approx_top_products(odd_run).collect()}
    assert {k for k, v in true.items() if v > 1.0} <= set(got)
    assert all(true[k] >= 0.9 and abs(v - true[k]) <= 0.05 * true[k] for k, v in got.items())


def test_sample_is_repeatable(odd_run):
    a = sorted(map(tuple, estimates.sampled_yearly_sales(odd_run).collect()))
    b = sorted(map(tuple, estimates.sampled_yearly_sales(odd_run).collect()))
    assert a == b
    lines = sum(r[1] for r in a)
    dated = odd_run.silver("crm_sales_details").where(F.col("sls_ord_dt").isNotNull()).count()
    assert abs(lines - 0.1 * dated) < 0.02 * dated


def test_column_cardinality_within_five_percent(odd_run):
    exact = {(r.table_name, r.column_name): r.distinct_values for r in profiling.raw_column_profile(odd_run).collect()}
    for r in profiling.approx_column_cardinality(odd_run).collect():
        want = exact[(r.table_name, r.column_name)]
        assert (r.approx_distinct == 0) == (want == 0)
        assert abs(r.approx_distinct - want) <= 0.05 * max(want, 1)


def test_forecast_trend_is_least_squares(odd_run):
    series = sorted((r.t, r.y) for r in forecast.monthly_series(odd_run).collect())
    t = np.array([p[0] for p in series])
    y = np.array([p[1] for p in series])
    slope, intercept = np.polyfit(t, y, 1)
    rows = forecast.monthly_sales_forecast(odd_run, horizon=6).orderBy("months_ahead").collect()
    assert [r.months_ahead for r in rows] == list(range(1, 7))
    for r in rows:
        assert abs(r.trend_sales - (intercept + slope * (t.max() + r.months_ahead))) < 1e-6 * abs(y).max()
        assert r.forecast_sales >= 0


def test_rfm_scores_follow_measures(odd_run):
    rows = segments.customer_rfm_segments(odd_run).collect()
    ids = [r.customer_id for r in rows]
    assert len(ids) == len(set(ids))
    for key, score, sign in (("monetary", "m_score", 1), ("frequency", "f_score", 1), ("recency_days", "r_score", -1)):
        ordered = sorted(rows, key=lambda r: sign * r[key])
        scores = [r[score] for r in ordered]
        assert all(1 <= s <= 5 for s in scores)
        assert scores == sorted(scores)
    assert {r.segment for r in rows} <= {name for name, _ in segments.SEGMENT_RULES} | {segments.DEFAULT_SEGMENT}
