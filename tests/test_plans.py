"""Physical plan shapes that matter at scale."""

import os
import re
import tempfile

import pytest

from starforge.operators import distinct
from starforge.plans import profiling, quality, refresh, reports
from starforge.plans.context import RunContext
from starforge.plans.erasure import erase_customers
from starforge.schemas import RAW_TABLES
from starforge.sources.warehouse import Warehouse
from tests.helpers import AS_OF, LOADED_AT


@pytest.fixture(scope="module")
def odd_run(spark, odd_dir):
    """A run whose plans start from the extracts, whatever other tests have written."""
    return RunContext.from_session(spark, odd_dir)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_sales_has_no_shuffle_and_no_python(odd_run):
    p = plan(odd_run.silver("crm_sales_details"))
    assert "Exchange" not in p and "Python" not in p


def test_no_python_udf_in_reports(odd_run):
    for fn in (reports.sales_by_country_year, reports.product_line_sales, reports.cohort_retention):
        assert "BatchEvalPython" not in plan(fn(odd_run)) and "ArrowEvalPython" not in plan(fn(odd_run))


def test_dimensions_never_use_a_single_partition(odd_run):
    # The only single-partition step allowed is over the per-partition count table.
    for df in (odd_run.dim_customers(), odd_run.dim_products(), odd_run.fact_sales()):
        lines = plan(df).splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                assert "HashAggregate(keys=[__part" in lines[i + 1]


def test_newest_customer_limits_groups_before_the_shuffle(odd_run):
    p = plan(odd_run.silver("crm_cust_info"))
    assert "WindowGroupLimit" in p


def test_lookup_pushes_filter_into_scan(spark, odd_run):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = RunContext(spark, odd_run.raw, LOADED_AT, AS_OF, Warehouse(spark, os.path.join(root, "wh")))
    found = refresh.customer_lookup(run, 10001)
    assert "PushedFilters: [IsNotNull(cst_id), EqualTo(cst_id,10001)]" in plan(found)


def test_scans_read_only_needed_columns(odd_run):
    p = plan(reports.late_shipments(odd_run))
    assert "sls_sales" not in p.split("ReadSchema")[1].split("\n")[0]


def test_top_k_limits_values_before_the_shuffle(odd_run):
    p = plan(reports.top_products_per_year(odd_run))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_version_neighbours_do_not_gather_a_key(odd_run):
    # The product plan reads positioned rows; no window is partitioned by the product key alone.
    p = plan(odd_run.silver("crm_prd_info"))
    windows = [line for line in p.splitlines() if "Window [" in line]
    assert windows and all("__part" in line for line in windows)


def test_measure_check_parses_once(odd_run):
    from starforge.plans import quality

    p = plan(quality.sales_measure_check(odd_run))
    filters = [line for line in p.splitlines() if "Filter" in line]
    assert all("RLIKE" not in line for line in filters)


@pytest.mark.parametrize("report", ["category_year_pivot", "sales_rollup", "product_margin_by_category", "category_sales_share", "product_line_sales"])
def test_lines_meet_products_without_being_sorted(odd_run, report):
    p = plan(getattr(reports, report)(odd_run))
    assert "ShuffledHashJoin" in p and "SortMergeJoin" not in p


@pytest.mark.parametrize(
    "report", ["product_line_sales", "order_summary", "duplicate_raw_rows", "product_sales_summary", "monthly_sales_trend"]
)
def test_rows_are_dealt_out_before_different_ones_are_gathered(odd_run, report, monkeypatch):
    monkeypatch.setattr(distinct, "ROWS_PER_TASK", 100)
    df = getattr(profiling if report == "duplicate_raw_rows" else reports, report)(odd_run)
    tasks = [int(n) for n in re.findall(r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plan(df))]
    assert max(tasks, default=0) >= odd_run.raw["crm_sales_details"].count() // 100


def test_sound_references_do_not_move_the_fact(spark):
    # Made-up keys: product 7 and customer 9 are in no dimension.
    fact = spark.createDataFrame([(1, 1), (7, 1), (1, 9), (None, 1), (7, None)], "product_number bigint, customer_key bigint")
    products, customers = spark.range(5).toDF("product_number"), spark.range(5).toDF("customer_key")
    found = quality.flag_missing_references(fact, products, customers)
    assert {tuple(r) for r in found.collect()} == {(7, 1, True, False), (1, 9, False, True), (None, 1, True, False), (7, None, True, True)}
    assert "hashpartitioning" not in plan(found)


@pytest.fixture(scope="module")
def written_run(spark, odd_run):
    """A written warehouse and the plans of what was staged in it, while Spark broadcasts nothing by size."""
    wh, plans, stage = Warehouse(spark, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "wh")), {}, Warehouse.stage

    def noted(self, layer, name, df, *args):
        plans[layer, name] = plan(df)
        return stage(self, layer, name, df, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "stage", noted)
        threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        run = RunContext(spark, {t: wh.write("raw", t, odd_run.raw[t]) for t in RAW_TABLES}, LOADED_AT, AS_OF, wh)
        refresh.write_silver_layer(run)
        refresh.write_gold_layer(run)
        yield run, plans
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_fact_lines_do_not_move_to_meet_products(written_run):
    assert "hashpartitioning(sls_prd_key" not in written_run[1]["gold", "fact_sales"]


def test_sales_do_not_move_to_lose_their_customers(spark, written_run):
    run, plans = written_run
    erase_customers(run, spark.createDataFrame([(10001,)], "customer_id bigint"))
    for table in (("raw", "crm_sales_details"), ("silver", "crm_sales_details"), ("gold", "fact_sales")):
        assert "hashpartitioning" not in plans[table]
