"""Erasing customers' personal data from every layer, while their sales stay without them.

A person shows up under an id, under the customer numbers that the CRM gave that
id, and under a surrogate key. All three are written as one kind of text, so each
table needs a single join with the people to be erased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions import parse_unsigned_id
from starforge.operators.lookup import sent_if_small
from starforge.plans.context import RunContext
from starforge.plans.gold import integrate_customers
from starforge.plans.silver import conformed_demographic_id, conformed_location_id
from starforge.schemas import GOLD_SCHEMAS, GOLD_TABLES
from starforge.session import discard, materialize
from starforge.sources.warehouse import Warehouse

REPORTED = ("crm_cust_info", "erp_cust_az12", "erp_loc_a101", "crm_sales_details")
# Columns that tie a sale to a customer.
_TIES = ("sls_cust_id", "customer_key")


def erase_customers(run: RunContext, requests: DataFrame) -> DataFrame:
    """Erase the customers in ``requests`` (column ``customer_id``) from ``run.warehouse``; returns what raw tables lost.

    CRM and ERP rows of a customer go, also ERP rows whose number another
    customer bears too, and sales lose their customer but nothing else. Other
    customers keep their surrogate keys.

    The raw tables change last, as only they tell a customer's numbers. So a run
    that stopped anywhere is completed by the next one. As each run rewrites the
    tables, gather requests and erase them together.

    Files of earlier releases still hold the data: hand the folders that
    ``Warehouse.outdated`` names to the storage's clean-up.
    """
    wh = run.warehouse
    written = materialize(_people(wh, requests), "erasure")
    people = sent_if_small(written)
    before = _counts(wh)
    try:
        for layer in ("gold", "typed", "silver", "raw"):
            revised = wh.revise(layer, lambda name, rows, layer=layer: _erased(wh, layer, name, rows, people))
            for name, rows in wh.read_tables(layer, revised).items():
                if not rows.join(people, _person(layer, name, rows) == people["person"], "left_semi").isEmpty():
                    raise RuntimeError(f"{layer}.{name} still holds customers to be erased")
        for name in GOLD_TABLES:
            wh.publish(name)
    finally:
        discard(written)
    after = _counts(wh)
    report = [
        (name, before[name][0], before[name][0] - after[name][0], before[name][1] - after[name][1], after[name][0]) for name in REPORTED
    ]
    return run.spark.createDataFrame(
        report, "table_name string, rows_before bigint, rows_removed bigint, rows_anonymised bigint, rows_after bigint"
    )


def _counts(wh: Warehouse) -> dict[str, tuple[int, int]]:
    """Rows of each reported raw table, and how many of them name a customer to whom something was sold."""
    tables = wh.read_tables("raw", REPORTED)
    tied = {name: F.count("sls_cust_id") if "sls_cust_id" in rows.columns else F.lit(0) for name, rows in tables.items()}
    return {name: tuple(rows.agg(F.count(F.lit(1)), tied[name]).first()) for name, rows in tables.items()}


def _people(wh: Warehouse, requests: DataFrame) -> DataFrame:
    """Every id, number and surrogate key of the requested customers, once each."""
    ids = requests.select(_id(F.col("customer_id")).alias("person")).where("person IS NOT NULL").distinct()
    crm = wh.read("raw", "crm_cust_info").withColumn("person", _id(F.col("cst_id"))).join(ids, "person", "left_semi")
    keys = wh.read("gold", "dim_customers").withColumn("person", _id(F.col("customer_id"))).join(ids, "person", "left_semi")
    names = ids.unionByName(crm.select(_number(F.col("cst_key")).alias("person"))).unionByName(keys.select(_key().alias("person")))
    return names.where("person IS NOT NULL").distinct()


def _id(value: Column) -> Column:
    return F.concat(F.lit("id "), parse_unsigned_id(value.cast("string")).cast("string"))


def _number(value: Column) -> Column:
    return F.concat(F.lit("number "), F.rtrim(value))


def _key() -> Column:
    return F.concat(F.lit("key "), F.col("customer_key").cast("string"))


def _person(layer: str, name: str, rows: DataFrame) -> Column | None:
    """Whom a row of the table is about; None for a table without customers."""
    columns = set(rows.columns)
    if "sls_cust_id" in columns:
        return _id(F.col("sls_cust_id"))
    if "cst_id" in columns:
        return F.coalesce(_id(F.col("cst_id")), _number(F.col("cst_key")))
    if "cid" in columns:
        if layer == "silver":  # conformed already
            return _number(F.col("cid"))
        return _number(conformed_demographic_id(F.col("cid")) if "bdate" in columns else conformed_location_id(F.col("cid")))
    if "customer_id" in columns:
        return _id(F.col("customer_id"))
    return _key() if "customer_key" in columns else None


def _erased(wh: Warehouse, layer: str, name: str, rows: DataFrame, people: DataFrame) -> DataFrame | None:
    """The table without these people; None if it holds no customers."""
    person = _person(layer, name, rows)
    if person is None:
        return None
    if name == "dim_customers":
        # Others may have had their country or birthdate from a number that goes.
        sources = wh.read_tables("silver", ["crm_cust_info", "erp_cust_az12", "erp_loc_a101"])
        kept = integrate_customers(*(_erased(wh, "silver", table, df, people) for table, df in sources.items()))
        return kept.join(rows.select("customer_id", "customer_key"), "customer_id").select(*GOLD_SCHEMAS[name].names)
    tie = next((c for c in _TIES if c in rows.columns and "customer_id" not in rows.columns), None)
    if tie:
        known = F.when(F.col("person").isNull(), F.col(tie)).alias(tie)
        return rows.join(people, person == people["person"], "left").select(*[known if c == tie else c for c in rows.columns])
    kept = rows.join(people, person == people["person"], "left_anti")
    # Lookups by id skip pages of sorted files.
    return kept.sortWithinPartitions("cst_id") if (layer, name) == ("silver", "crm_cust_info") else kept
