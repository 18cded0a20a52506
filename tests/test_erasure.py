"""Erased customers are gone from every layer, and a stopped erasure is completed by the next."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from starforge.plans import refresh
from starforge.plans.context import RunContext
from starforge.plans.erasure import erase_customers
from starforge.schemas import RAW_TABLES
from starforge.sources.warehouse import Warehouse
from tests.helpers import AS_OF, LOADED_AT, normalized

MEASURES = ["order_number", "order_date", "sales_amount", "quantity", "price"]


def readable(text):
    digits = (text or "").strip(" ")
    return int(digits) if re.fullmatch("[0-9]+", digits) and int(digits) < 2**63 else None


def expected_report(raw, asked):
    """The same by plain Python over collected rows."""
    crm = [(readable(r.cst_id), r.cst_key and r.cst_key.rstrip(" ")) for r in raw["crm_cust_info"].collect()]
    numbers = {number for i, number in crm if i in asked and number is not None}
    cids = {
        "erp_cust_az12": lambda c: re.sub("^NAS", "", c, flags=re.I).rstrip(" "),
        "erp_loc_a101": lambda c: c.replace("-", "").rstrip(" "),
    }
    lost = {"crm_cust_info": (len(crm), sum(i in asked or (i is None and number in numbers) for i, number in crm), 0)}
    for table, conform in cids.items():
        rows = [r.cid for r in raw[table].collect()]
        lost[table] = (len(rows), sum(c is not None and conform(c) in numbers for c in rows), 0)
    sold = [readable(r.sls_cust_id) for r in raw["crm_sales_details"].collect()]
    lost["crm_sales_details"] = (len(sold), 0, sum(i in asked for i in sold))
    return sorted((t, n, gone, anonymous, n - gone) for t, (n, gone, anonymous) in lost.items())


def test_erasure_after_a_stop(spark, odd_run, monkeypatch):
    wh = Warehouse(spark, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "wh"))
    for name in RAW_TABLES:
        wh.deliver("raw", name, odd_run.raw[name], "first")
    run = RunContext(spark, wh.read_tables("raw", RAW_TABLES), LOADED_AT, AS_OF, wh)
    refresh.patch_create_dates(run)
    refresh.write_silver_layer(run)
    refresh.write_gold_layer(run)
    keys = {r.customer_id: r.customer_key for r in wh.read("gold", "dim_customers").collect()}
    asked = {i for i in keys if i % 7 == 0}
    assert 0 < len(asked) < len(keys)
    requests = spark.createDataFrame([(i,) for i in asked] + [(None,), (min(asked),)], "customer_id bigint")
    expected = expected_report(run.raw, asked)
    sales = normalized(wh.read("gold", "fact_sales").select(MEASURES).collect())

    revise = Warehouse.revise

    def stop_before_silver(self, layer, change):
        if layer == "silver":
            raise KeyboardInterrupt
        return revise(self, layer, change)

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "revise", stop_before_silver)
        with pytest.raises(KeyboardInterrupt):
            erase_customers(run, requests)
    assert sorted(map(tuple, erase_customers(run, requests).collect())) == expected
    assert all(r.rows_removed == r.rows_anonymised == 0 for r in erase_customers(run, requests).collect())

    gold = wh.read_tables("gold", ["dim_customers", "fact_sales"])
    assert {r.customer_id: r.customer_key for r in gold["dim_customers"].collect()} == {i: k for i, k in keys.items() if i not in asked}
    assert normalized(gold["fact_sales"].select(MEASURES).collect()) == sales
    assert wh.loads("raw", "crm_sales_details") == {"first"} and wh.outdated("raw")
    assert not {readable(r.cst_id) for r in wh.read("raw", "crm_cust_info_patched").collect()} & asked

    # Apart from surrogate keys, all tables are those that a refresh makes of the remaining raw rows.
    anew = RunContext(spark, wh.read_tables("raw", RAW_TABLES), LOADED_AT, AS_OF)
    for name in RAW_TABLES:
        assert normalized(wh.read("silver", name).collect()) == normalized(anew.silver(name).collect())
    assert normalized(gold["dim_customers"].drop("customer_key").collect()) == normalized(anew.dim_customers().drop("customer_key").collect())

    def sold_to(fact, customers):
        return normalized(fact.join(customers.select("customer_key", "customer_id"), "customer_key", "left").select("customer_id", *MEASURES).collect())

    assert sold_to(gold["fact_sales"], gold["dim_customers"]) == sold_to(anew.fact_sales(), anew.dim_customers())
    assert spark.table("fact_sales").where(F.col("customer_key").isin([keys[i] for i in asked])).isEmpty()
