"""CSV landing, warehouse writes and refresh reruns."""

import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from starforge.functions import parse_iso_date
from starforge.plans import refresh
from starforge.plans.context import RunContext
from starforge.schemas import RAW_TABLES, raw_schema
from starforge.sources.csv_extracts import read_csv_extract, write_csv_extract
from starforge.sources.warehouse import Warehouse
from tests.helpers import AS_OF, LOADED_AT


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_round_trip_keeps_spaces_cr_and_quotes(spark, work):
    # Made-up location rows with awkward characters.
    rows = [
        ("CK-1", "DE\r"),
        (" CK-2 ", ' say "hi", twice '),
        ("CK-3", "multi\nline"),
        ("CK-4", ""),
        ("CK-5", None),
        ("CK-6", "Zürich"),
    ]
    df = spark.createDataFrame(rows, raw_schema("erp_loc_a101"))
    path = os.path.join(work, "loc")
    write_csv_extract(df, path)
    back = read_csv_extract(spark, path, "erp_loc_a101")
    expected = [(a, b if b != "" else None) for a, b in rows]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(expected, key=str)


def test_bad_header_fails(spark, work):
    path = os.path.join(work, "bad.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("cid,country\nCK-1,DE\n")
    with pytest.raises(Exception):
        read_csv_extract(spark, path, "erp_loc_a101").collect()


def test_wrong_field_count_fails(spark, work):
    path = os.path.join(work, "short.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("cid,cntry\nCK-1,DE,extra\n")
    with pytest.raises(Exception):
        read_csv_extract(spark, path, "erp_loc_a101").collect()


def test_land_and_refresh_twice_gives_same_tables(spark, odd_run, work):
    wh = Warehouse(spark, os.path.join(work, "wh"))
    paths = {}
    for t in RAW_TABLES:
        paths[t] = os.path.join(work, "landing", t)
        write_csv_extract(odd_run.raw[t], paths[t])
    first = sorted(map(tuple, refresh.warehouse_refresh(spark, paths, wh, LOADED_AT, AS_OF).collect()))
    snap = {t: sorted(map(tuple, wh.read("gold", t).collect()), key=str) for t in ("dim_customers", "fact_sales")}
    second = sorted(map(tuple, refresh.warehouse_refresh(spark, paths, wh, LOADED_AT, AS_OF).collect()))
    assert first == second
    for t, rows in snap.items():
        assert sorted(map(tuple, wh.read("gold", t).collect()), key=str) == rows
    counts = {(layer, t): n for layer, t, n in first}
    for t in RAW_TABLES:
        assert counts[("raw", t)] == odd_run.raw[t].count()
    assert counts[("gold", "fact_sales")] == odd_run.fact_sales().count()
    assert spark.sql("SELECT count(*) FROM fact_sales").first()[0] == counts[("gold", "fact_sales")]


def test_patch_and_retype(spark, odd_run, work):
    run = RunContext(spark, odd_run.raw, LOADED_AT, AS_OF, Warehouse(spark, os.path.join(work, "wh")))
    patched = refresh.patch_create_dates(run)
    assert patched.count() == odd_run.raw["crm_cust_info"].count()
    assert patched.where(F.length(F.rtrim("cst_create_date")) == 11).count() == 0
    bad = refresh.retype_birthdate(run)
    assert bad.count() > 0
    with pytest.raises(refresh.RetypeRefused):
        refresh.retype_birthdate_strict(run)
    good_raw = dict(odd_run.raw)
    b = F.col("bdate")
    good_raw["erp_cust_az12"] = odd_run.raw["erp_cust_az12"].where(
        b.isNull() | parse_iso_date(b, prefix=False).isNotNull()
    )
    good = RunContext(spark, good_raw, LOADED_AT, AS_OF, run.warehouse)
    typed = refresh.retype_birthdate_strict(good)
    assert dict(typed.dtypes)["bdate"] == "date"


def test_reports_over_the_published_warehouse(spark, odd_run, work):
    from starforge.plans import reports

    run = RunContext(spark, odd_run.raw, LOADED_AT, AS_OF, Warehouse(spark, os.path.join(work, "wh")))
    for t in RAW_TABLES:
        run.warehouse.write("raw", t, odd_run.raw[t])
    refresh.refresh_silver(run)
    refresh.refresh_gold(run)
    published = RunContext.from_warehouse(spark, run.warehouse.root, LOADED_AT, AS_OF)
    a = sorted(map(tuple, reports.sales_by_country_year(published).collect()), key=str)
    b = sorted(map(tuple, reports.sales_by_country_year(odd_run).collect()), key=str)
    assert a == b


def test_recreate_append_and_read_columns(spark, odd_run, work):
    from starforge.schemas import raw_schema

    wh = Warehouse(spark, os.path.join(work, "wh"))
    wh.recreate_tables("raw", {"erp_loc_a101": raw_schema("erp_loc_a101")})
    assert wh.read("raw", "erp_loc_a101").count() == 0
    rows = odd_run.raw["erp_loc_a101"]
    wh.append("raw", "erp_loc_a101", rows.select("cntry", "cid"))
    wh.append("raw", "erp_loc_a101", rows)
    assert wh.read("raw", "erp_loc_a101").count() == 2 * rows.count()
    assert wh.read("raw", "erp_loc_a101", ["cid"]).columns == ["cid"]
    assert spark.table("raw.erp_loc_a101").count() == 2 * rows.count()


def test_update_where_and_retype(spark):
    from starforge.operators.table_ops import RetypeError, retype_column, update_where

    # Made-up create dates, one with a stray trailing character.
    df = spark.createDataFrame([("1", "2020-01-01\r"), ("2", "2020-01-02"), ("3", None)], "id string, d string")
    patched = update_where(df, F.length("d") == 11, {"d": F.substring("d", 1, 10)})
    assert [r.d for r in patched.orderBy("id").collect()] == ["2020-01-01", "2020-01-02", None]
    typed = retype_column(patched, "d", parse_iso_date(F.col("d"), prefix=False))
    assert dict(typed.dtypes)["d"] == "date"
    with pytest.raises(RetypeError):
        retype_column(df, "d", parse_iso_date(F.col("d"), prefix=False))


def test_command_line_and_csv_refresh(spark, odd_run, work):
    from starforge.__main__ import main
    from starforge.jobs import warehouse_refresh_from_csv
    from starforge.plans.context import WAREHOUSE_CONF

    extracts = os.path.join(work, "extracts")
    for t in RAW_TABLES:
        write_csv_extract(odd_run.raw[t], os.path.join(extracts, t))
    spark.conf.set(WAREHOUSE_CONF, os.path.join(work, "wh"))
    try:
        counts = {(r.layer, r.table_name): r.row_count for r in warehouse_refresh_from_csv(spark, extracts).collect()}
    finally:
        spark.conf.unset(WAREHOUSE_CONF)
    assert counts[("raw", "crm_sales_details")] == odd_run.raw["crm_sales_details"].count()
    assert counts[("gold", "dim_customers")] == odd_run.dim_customers().count()

    out = os.path.join(work, "report")
    try:
        assert main(["sales_by_country_year", os.environ["TEST_DATA_DIR"] + "/odd", "--warehouse",
                     os.path.join(work, "wh2"), "--output", out]) == 0
    finally:
        spark.conf.unset(WAREHOUSE_CONF)
    assert spark.read.parquet(out).count() > 0


@pytest.mark.parametrize(
    "name", ["refresh_silver", "refresh_gold", "quality_check_suite", "patch_create_dates", "retype_birthdate"]
)
def test_writing_jobs_match_duckdb(spark, odd_dir, odd_duck, name):
    from tests.helpers import assert_matches_sql

    run = RunContext.from_session(spark, odd_dir)
    assert_matches_sql(getattr(refresh, name)(run), odd_duck, getattr(refresh, name.upper() + "_SQL"))


def test_csv_refresh_accepts_single_files(spark, work):
    from starforge.jobs import warehouse_refresh_from_csv
    from starforge.plans.context import WAREHOUSE_CONF

    # Made-up single-file extracts, one row each.
    extracts = os.path.join(work, "files")
    os.makedirs(extracts)
    rows = {
        "crm_cust_info": "1,CK1,Ann,Lee,S,F,2020-01-01",
        "crm_prd_info": "1,AB-CD-P1,Bike,10,M,2011-07-01,",
        "crm_sales_details": "SO1,P1,1,20200101,20200105,20200110,20,2,10",
        "erp_cust_az12": "NASCK1,1980-01-01,F",
        "erp_loc_a101": "CK-1,DE",
        "erp_px_cat_g1v2": "AB_CD,Bikes,Road,Yes",
    }
    from starforge.schemas import RAW_COLUMNS

    for t, line in rows.items():
        with open(os.path.join(extracts, f"{t}.csv"), "w", encoding="utf-8") as f:
            f.write(",".join(RAW_COLUMNS[t]) + "\n" + line + "\n")
    spark.conf.set(WAREHOUSE_CONF, os.path.join(work, "wh"))
    try:
        counts = {(r.layer, r.table_name): r.row_count for r in warehouse_refresh_from_csv(spark, extracts).collect()}
    finally:
        spark.conf.unset(WAREHOUSE_CONF)
    assert counts[("raw", "crm_sales_details")] == 1
    assert counts[("gold", "fact_sales")] == 1
    assert counts[("gold", "dim_customers")] == 1


def test_held_results_and_last_good_versions_survive(spark, work):
    wh = Warehouse(spark, os.path.join(work, "versions"))
    held = wh.write("silver", "t", spark.range(5))
    wh.write("silver", "t", spark.range(9))
    assert (held.count(), wh.read("silver", "t").count(), spark.table("silver.t").count()) == (5, 9, 9)
    with pytest.raises(Exception):
        wh.write("silver", "t", spark.range(3).selectExpr("raise_error('made up') AS id"))
    assert wh.read("silver", "t").count() == 9
    other = Warehouse(spark, os.path.join(work, "others"))
    other.write("gold", "published", spark.range(2))
    wh.write("gold", "published", spark.range(4))
    other.publish("published")
    assert spark.newSession().table("published").count() == 2


def test_deliveries_count_once_and_as_a_whole(spark, work, monkeypatch):
    wh = Warehouse(spark, os.path.join(work, "deliveries"))
    day = lambda *ids: spark.createDataFrame([(i,) for i in ids], "id long")
    assert wh.deliver("raw", "lines", day(1, 1, 2), "monday")
    assert not wh.deliver("raw", "lines", day(1, 1, 2), "monday")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:  # stopped after the rows were written, before they count
        patch.setattr(wh, "_release", stop)
        with pytest.raises(KeyboardInterrupt):
            wh.deliver("raw", "lines", day(3), "tuesday")
    rows = lambda: sorted(r.id for r in wh.read("raw", "lines").collect())
    assert rows() == [1, 1, 2] and wh.loads("raw", "lines") == {"monday"}
    assert wh.deliver("raw", "lines", day(3), "tuesday")
    assert rows() == sorted(r.id for r in spark.table("raw.lines").collect()) == [1, 1, 2, 3]


def test_star_schema_changes_in_one_step(spark, odd_run, work, monkeypatch):
    run = RunContext(spark, odd_run.raw, LOADED_AT, AS_OF, Warehouse(spark, os.path.join(work, "star")))
    refresh.refresh_gold(run)
    names = ["dim_customers", "dim_products", "fact_sales"]
    held = lambda: [spark.newSession().table(n).count() for n in names]
    before = held()
    fewer = dict(odd_run.raw, crm_cust_info=odd_run.raw["crm_cust_info"].limit(3), crm_sales_details=odd_run.raw["crm_sales_details"].limit(5))
    later = lambda: RunContext(spark, fewer, LOADED_AT, AS_OF, Warehouse(spark, run.warehouse.root))

    def stop(*_):
        raise KeyboardInterrupt

    for step, expected in (("_release", before), ("_show", [3, before[1], 5])):
        with monkeypatch.context() as patch:
            patch.setattr(Warehouse, step, stop)
            with pytest.raises(KeyboardInterrupt):
                refresh.refresh_gold(later())
        assert held()[:2] == expected[:2] and (held()[2] == before[2]) == (step == "_release")


def test_writers_of_one_layer_keep_each_others_tables(spark, work):
    wh = Warehouse(spark, os.path.join(work, "writers"))
    refresh.run_concurrently({f"t{i}": (lambda i=i: wh.write("silver", f"t{i}", spark.range(i))) for i in range(6)})
    assert [wh.read("silver", f"t{i}").count() for i in range(6)] == list(range(6))


def test_deliveries_that_arrive_together_all_count(spark, work):
    wh = Warehouse(spark, os.path.join(work, "together"))
    with ThreadPoolExecutor(6) as pool:
        for new in (True, False):
            sent = pool.map(lambda n: wh.deliver("raw", "parcels", spark.range(n, n + 1), f"load-{n}"), range(6))
            assert list(sent) == [new] * 6
    assert sorted(r.id for r in wh.read("raw", "parcels").collect()) == list(range(6))
    assert spark.table("raw.parcels").count() == 6
