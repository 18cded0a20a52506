"""Deliveries applied one after the other end where a full refresh would."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starforge.plans.context import RunContext
from starforge.plans.incremental import apply_delivery
from starforge.schemas import RAW_TABLES, raw_schema
from starforge.sources.warehouse import Warehouse
from tests.helpers import AS_OF, LOADED_AT, normalized

switch = Warehouse.switch


def test_deliveries_in_any_order_equal_a_full_refresh(spark, odd_run, monkeypatch):
    wh = Warehouse(spark, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "wh"))
    part = F.pmod(F.hash("cst_id"), F.lit(2)), F.pmod(F.hash("prd_start_dt"), F.lit(2)), F.pmod(F.hash("sls_cust_id"), F.lit(2))
    crm = ("crm_cust_info", "crm_prd_info", "crm_sales_details")

    def delivery(turn):
        rows = {t: odd_run.raw[t].where(p == turn) for t, p in zip(crm, part)}
        others = {t: odd_run.raw[t] for t in RAW_TABLES if t not in crm and turn == 1}
        return RunContext(spark, rows | others, LOADED_AT, AS_OF, wh)

    assert apply_delivery(delivery(1), "first")
    keys = {r.customer_id: r.customer_key for r in wh.read("gold", "customer_keys").collect()}

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:  # stopped after all rows were written
        patch.setattr(Warehouse, "switch", lambda self, layer, folders: stop() if layer == "gold" else switch(self, layer, folders))
        with pytest.raises(KeyboardInterrupt):
            apply_delivery(delivery(0), "second")
    assert wh.read("gold", "dim_customers").count() == len(keys)
    assert apply_delivery(delivery(0), "second") and not apply_delivery(delivery(0), "second")

    later = {r.customer_id: r.customer_key for r in wh.read("gold", "dim_customers").collect()}
    assert {i: later[i] for i in keys} == keys and sorted(later.values()) == list(range(1, len(later) + 1))
    for table in RAW_TABLES:
        assert normalized(wh.read("silver", table).collect()) == normalized(odd_run.silver(table).collect())
    measures = ["order_number", "order_date", "sales_amount", "quantity", "price"]
    assert normalized(wh.read("gold", "fact_sales").select(measures).collect()) == normalized(odd_run.fact_sales().select(measures).collect())


def test_complete_fact_rows_stay_as_they_are(spark):
    # Made-up extracts. The second delivery brings customer 2, a new version of the first product and its code in another category.
    wh = Warehouse(spark, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "wh"))
    products = [("1", "AA-AA-P-1", "2020-01-01"), ("2", "BB-BB-P-2", "2020-01-01"), ("3", "AA-AA-P-1", "2024-01-01"), ("4", "CC-CC-P-1", "2024-01-01")]
    sales = [("S1", "P-1", "1"), ("S2", "P-1", "2"), ("S3", "P-2", "1"), ("S4", "P-1", None), ("S5", "P-9", "1"), ("S1", "P-1", "1")]

    def rows(table, values, *columns):
        given = spark.createDataFrame(values, ", ".join(f"{c} string" for c in columns))
        return given.select(*(F.col(f.name) if f.name in columns else F.lit(None).cast("string").alias(f.name) for f in raw_schema(table).fields))

    def run(customers, products, sales, others):
        raw = {
            "crm_cust_info": rows("crm_cust_info", customers, "cst_id"),
            "crm_prd_info": rows("crm_prd_info", products, "prd_id", "prd_key", "prd_start_dt"),
            "crm_sales_details": rows("crm_sales_details", sales, "sls_ord_num", "sls_prd_key", "sls_cust_id"),
        }
        return RunContext(spark, raw | {t: spark.createDataFrame([], raw_schema(t)) for t in RAW_TABLES if t not in raw and others}, LOADED_AT, AS_OF, wh)

    def named(fact, customers, products):
        joined = fact.join(customers.select("customer_key", "customer_id"), "customer_key", "left").join(products, "product_number", "left")
        return normalized(joined.select("order_number", "customer_id", "product_id", "category_id").collect())

    assert apply_delivery(run([("1",)], products[:2], sales[:5], True), "first")
    kept = wh.folders("gold", "fact_sales")["first"]
    assert apply_delivery(run([("2",)], products[2:], sales[5:], False), "second")
    assert wh.folders("gold", "fact_sales")["first"] == kept

    whole = run([("1",), ("2",)], products, sales, True)
    expected = named(whole.fact_sales(), whole.dim_customers(), whole.dim_products())
    assert len(expected) == 10
    assert named(*(wh.read("gold", t) for t in ("fact_sales", "dim_customers", "dim_products"))) == expected
    assert spark.table("fact_sales").count() == len(expected)
