"""Streaming jobs run to completion over a raw extract folder.

Each job streams the raw table in ``source_dir`` with an available-now
trigger, keeping its checkpoint and output under the warehouse root; run it
again and it resumes from its checkpoint, picking up only new files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starforge.plans import refresh
from starforge.plans.context import RunContext
from starforge.streaming.customers import CUSTOMER_COLUMNS, ensure_customer_table, latest_customers_stream
from starforge.streaming.sales import BATCH, MONTHLY_SALES, land_sales_stream, monthly_sales_stream, orphan_sales_stream


def _paths(run: RunContext, name: str) -> tuple[str, str]:
    base = f"{run.warehouse.root}/stream/{name}"
    return f"{base}/table", f"{base}/_checkpoint"


def _source(source_dir: str, table: str) -> str:
    return os.path.join(source_dir, f"{table}.parquet")


def stream_land_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    run = RunContext.from_session(spark, source_dir)
    target, ckpt = _paths(run, "crm_sales_details")
    land_sales_stream(spark, _source(source_dir, "crm_sales_details"), target, ckpt).awaitTermination()
    return spark.read.parquet(target)


def stream_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    run = RunContext.from_session(spark, source_dir)
    _, ckpt = _paths(run, MONTHLY_SALES)
    monthly_sales_stream(spark, _source(source_dir, "crm_sales_details"), run.warehouse, ckpt).awaitTermination()
    return run.warehouse.read("gold", MONTHLY_SALES)


def stream_orphan_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    run = RunContext.from_session(spark, source_dir)
    refresh.clean_customers(run)
    customers = lambda: run.warehouse.read("silver", "crm_cust_info", ["cst_id"])
    target, ckpt = _paths(run, "orphan_sales")
    orphan_sales_stream(spark, _source(source_dir, "crm_sales_details"), customers, target, ckpt).awaitTermination()
    return spark.read.parquet(target).drop(BATCH)


def stream_latest_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    run = RunContext.from_session(spark, source_dir)
    _, ckpt = _paths(run, "latest_customers")
    ensure_customer_table(run.warehouse)
    latest_customers_stream(spark, _source(source_dir, "crm_cust_info"), run.warehouse, ckpt, run.loaded_at).awaitTermination()
    return run.warehouse.read("silver", "crm_cust_info", CUSTOMER_COLUMNS)
