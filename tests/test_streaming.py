"""Streaming jobs: arrival in several files, a stop part-way and a restart."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starforge.plans import quality, reports
from starforge.plans.context import RunContext
from starforge.schemas import SILVER_SCHEMAS, raw_schema
from starforge.sources.warehouse import Warehouse
from starforge.streaming.customers import ensure_customer_table, latest_customers_stream, newest_per_customer
from starforge.streaming.sales import BATCH, land_sales_stream, monthly_sales_stream, orphan_sales_stream


def _land_in_parts(df, folder, parts):
    """Write ``df`` as ``parts`` files arriving one after another (order kept by a row number)."""
    numbered = df.withColumn("__n", F.monotonically_increasing_id())
    for i in range(parts):
        numbered.where(F.pmod(F.col("__n"), F.lit(parts)) == i).drop("__n").coalesce(1).write.mode(
            "append"
        ).parquet(folder)


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_land_sales_survives_restart(spark, odd_run, work):
    raw = odd_run.raw["crm_sales_details"]
    landing, target, ckpt = (os.path.join(work, p) for p in ("landing", "table", "ckpt"))
    _land_in_parts(raw, landing, 2)
    land_sales_stream(spark, landing, target, ckpt, max_files_per_trigger=1).awaitTermination()
    first = spark.read.parquet(target).count()
    _land_in_parts(raw.limit(0).unionByName(raw.where(F.col("sls_ord_num").isNotNull()).limit(500)), landing, 1)
    land_sales_stream(spark, landing, target, ckpt, max_files_per_trigger=1).awaitTermination()
    land_sales_stream(spark, landing, target, ckpt).awaitTermination()
    got = spark.read.parquet(target)
    from starforge.plans.silver import clean_sales

    expected = clean_sales(spark.read.parquet(landing), None)
    assert first == raw.count()
    assert _multiset(got) == _multiset(expected)


def test_monthly_totals_count_late_rows_once(spark, odd_run, work, monkeypatch):
    raw = odd_run.raw["crm_sales_details"]
    landing, ckpt = os.path.join(work, "landing"), os.path.join(work, "ckpt")
    warehouse = Warehouse(spark, os.path.join(work, "wh"))
    _land_in_parts(raw, landing, 3)
    query = monthly_sales_stream(spark, landing, warehouse, ckpt, trigger={"processingTime": "1 second"},
                                 max_files_per_trigger=1)
    query.processAllAvailable()
    query.stop()
    before = warehouse.read("gold", "monthly_sales")
    months = _multiset(before)
    raw.limit(50).write.mode("append").parquet(landing)

    def stop(*_):
        raise RuntimeError("stopped before the switch")

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "switch", stop)
        with pytest.raises(Exception, match="stopped before the switch"):
            monthly_sales_stream(spark, landing, warehouse, ckpt).awaitTermination()
    assert _multiset(warehouse.read("gold", "monthly_sales")) == months
    monthly_sales_stream(spark, landing, warehouse, ckpt).awaitTermination()
    assert _multiset(before) == months  # what is being read stays readable
    odd_run = RunContext(spark, {**odd_run.raw, "crm_sales_details": spark.read.parquet(landing)}, odd_run.loaded_at, odd_run.as_of)
    expected = reports.monthly_sales_trend(odd_run).select("order_month", "total_sales", "total_quantity", "lines")
    assert _multiset(warehouse.read("gold", "monthly_sales")) == _multiset(expected)


def test_orphans_flagged_once(spark, odd_run, work):
    raw = odd_run.raw["crm_sales_details"]
    landing, target, ckpt = (os.path.join(work, p) for p in ("landing", "table", "ckpt"))
    _land_in_parts(raw, landing, 2)
    customers = lambda: odd_run.silver("crm_cust_info")
    orphan_sales_stream(spark, landing, customers, target, ckpt, max_files_per_trigger=1).awaitTermination()
    orphan_sales_stream(spark, landing, customers, target, ckpt).awaitTermination()
    assert _multiset(spark.read.parquet(target).drop(BATCH)) == _multiset(quality.orphan_sales(odd_run))


def test_orphans_are_checked_against_the_customers_of_the_moment(spark, work):
    landing, target, ckpt = (os.path.join(work, p) for p in ("landing", "table", "ckpt"))
    warehouse = Warehouse(spark, os.path.join(work, "wh"))
    customers = lambda: warehouse.read("silver", "crm_cust_info")
    for known in (1, 2):
        warehouse.write("silver", "crm_cust_info", spark.range(1, known + 1).withColumnRenamed("id", "cst_id"))
        lines = spark.createDataFrame([(f"SO{known}{c}", None, str(c)) + (None,) * 6 for c in (1, 2, 3)], raw_schema("crm_sales_details"))
        lines.write.mode("append").parquet(landing)
        orphan_sales_stream(spark, landing, customers, target, ckpt).awaitTermination()
    assert {r["sls_ord_num"] for r in spark.read.parquet(target).collect()} == {"SO12", "SO13", "SO23"}


def test_latest_customers_upsert(spark, odd_run, work):
    raw = odd_run.raw["crm_cust_info"]
    landing, ckpt = (os.path.join(work, p) for p in ("landing", "ckpt"))
    warehouse = Warehouse(spark, os.path.join(work, "wh"))
    ensure_customer_table(warehouse)
    _land_in_parts(raw, landing, 3)
    query = latest_customers_stream(spark, landing, warehouse, ckpt, trigger={"processingTime": "1 second"}, max_files_per_trigger=1)
    query.processAllAvailable()
    query.stop()
    latest_customers_stream(spark, landing, warehouse, ckpt).awaitTermination()
    got = warehouse.read("silver", "crm_cust_info")
    want = odd_run.silver("crm_cust_info")
    assert got.columns == want.columns
    assert _multiset(got.select("cst_id", "cst_create_date")) == _multiset(want.select("cst_id", "cst_create_date"))
    assert got.count() == got.select("cst_id").distinct().count()


def test_upsert_stopped_before_the_switch_loses_no_customer(spark, work, monkeypatch):
    landing, ckpt = (os.path.join(work, p) for p in ("landing", "ckpt"))
    warehouse = Warehouse(spark, os.path.join(work, "wh"))
    held = [(i, f"CK{i}", None, None, None, None, dt.date(2020, 1, 1), None, "kept") for i in range(1, 6)]
    schema = StructType(SILVER_SCHEMAS["crm_cust_info"].fields + [StructField("extra", StringType())])
    warehouse.write("silver", "crm_cust_info", spark.createDataFrame(held, schema))
    rows = [("1", "older", None, None, None, None, "2019-01-01"), ("2", "newer", None, None, None, None, "2021-01-01"),
            ("3", "tied", None, None, None, None, "2020-01-01"), ("9", "new", None, None, None, None, None)]
    spark.createDataFrame(rows, raw_schema("crm_cust_info")).write.parquet(landing)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "switch", stop)
        with pytest.raises(StreamingQueryException):
            latest_customers_stream(spark, landing, warehouse, ckpt).awaitTermination()
    assert warehouse.read("silver", "crm_cust_info").count() == 5
    latest_customers_stream(spark, landing, warehouse, ckpt).awaitTermination()
    got = {r["cst_id"]: (r["cst_key"], r["extra"]) for r in warehouse.read("silver", "crm_cust_info").collect()}
    assert got == {1: ("CK1", "kept"), 2: ("newer", None), 3: ("CK3", "kept"), 4: ("CK4", "kept"), 5: ("CK5", "kept"), 9: ("new", None)}


def test_upsert_keeps_customers_when_a_column_is_new(spark):
    row = "id AS cst_id, DATE'2020-01-01' + INTERVAL '{}' DAY AS cst_create_date"
    held = spark.range(50).selectExpr(*row.format(0).split(", "), "1 AS a")
    arrived = spark.range(45, 60).selectExpr(*row.format(1).split(", "), "2 AS a", "'x' AS b")
    got = newest_per_customer(held, arrived)
    assert got.groupBy("a", "b").count().orderBy("a").collect() == [(1, None, 45), (2, "x", 15)]


def test_jobs_run_on_empty_extracts(spark, work):
    from starforge import jobs
    from starforge.schemas import RAW_TABLES
    from starforge.streaming import jobs as stream_jobs

    src = os.path.join(work, "empty")
    for t in RAW_TABLES:
        spark.createDataFrame([], raw_schema(t)).write.parquet(os.path.join(src, f"{t}.parquet"))
    for job in (stream_jobs.stream_latest_customers, stream_jobs.stream_monthly_sales, jobs.refresh_gold,
                jobs.top_customers, jobs.product_revenue_concentration, jobs.customer_rfm_segments,
                jobs.monthly_sales_forecast, jobs.customer_identity_clusters, jobs.approx_top_products):
        out = job(spark, src)
        assert out.columns
        out.collect()
