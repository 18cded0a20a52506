"""Discovered keys, references and mistyped numbers against plain versions, and the rows set aside."""

import os
import random
import tempfile
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starforge.plans import deliveries, quarantine, reports
from starforge.plans.context import RunContext
from starforge.sources.warehouse import Warehouse
from tests.helpers import AS_OF, LOADED_AT, assert_matches_sql


def plain_keys(rows, columns):
    rows = set(rows)
    keys = []
    for size in range(1, len(columns) + 1):
        for s in combinations(range(len(columns)), size):
            if not any(set(k) <= set(s) for k in keys) and len({tuple(r[i] for i in s) for r in rows}) == len(rows):
                keys.append(s)
    return sorted((tuple(columns[i] for i in k), sum(any(r[i] is None for i in k) for r in rows)) for k in keys)


@pytest.mark.parametrize("name", ["customer_lifetime_value", "product_sales_summary", "sales_layer_reconciliation"])
def test_reports_match_duckdb(odd_run, odd_duck, name):
    assert_matches_sql(getattr(reports, name)(odd_run), odd_duck, getattr(reports, name.upper() + "_SQL"))


def test_quarantine_holds_each_affected_row_once(odd_run, odd_duck):
    assert_matches_sql(quarantine.quarantine_unreadable_rows(odd_run), odd_duck, quarantine.QUARANTINE_UNREADABLE_ROWS_SQL)
    for table, columns in quarantine.CHECKED_COLUMNS.items():
        kept = odd_run.warehouse.read("quarantine", table).drop("lost_values")
        affected = odd_run.raw[table].where(F.size(quarantine.lost_values(columns)) > 0)
        assert kept.exceptAll(affected).count() == affected.exceptAll(kept).count() == 0


def test_catalog_describes_the_published_tables(spark, odd_run):
    from starforge.plans.catalog import gold_data_catalog
    from starforge.schemas import GOLD_SCHEMAS

    run = RunContext(spark, odd_run.raw, LOADED_AT, AS_OF, Warehouse(spark, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "wh")))
    rows = gold_data_catalog(run).collect()
    assert {(r.table_name, r.position, r.column_name) for r in rows} == {(t, i, c) for t, s in GOLD_SCHEMAS.items() for i, c in enumerate(s.names, 1)}
    assert all(r.description.strip() and r.null_count <= r.row_count for r in rows)
    with open(f"{run.warehouse.root}/documents/data-catalog-20270101T000000.md", encoding="utf-8") as document:
        assert document.read().count("| string |") == sum(r.data_type == "string" for r in rows)


def test_sales_deliveries_count_once(spark, odd_run):
    run = RunContext(spark, odd_run.raw, LOADED_AT, AS_OF, Warehouse(spark, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "wh")))
    lines = odd_run.raw["crm_sales_details"].limit(40).cache()
    assert deliveries.append_sales_delivery(run, lines, "b") and deliveries.append_sales_delivery(run, lines, "a")
    assert not deliveries.append_sales_delivery(run, lines.limit(1), "b")
    assert sorted((r.load_id, r["count"]) for r in deliveries.delivered_sales(run).groupBy("load_id").count().collect()) == [("a", 40), ("b", 40)]
