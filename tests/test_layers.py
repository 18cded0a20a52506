"""Silver and gold plans on the odd tables: DuckDB statements, invariants and multi-row cases."""

import pytest
from pyspark.sql import functions as F

from starforge.plans import gold, silver
from starforge.plans.context import RunContext
from starforge.sources.raw import read_raw_tables
from tests.helpers import AS_OF, LOADED_AT, assert_matches_sql

SILVER_CASES = [
    ("crm_cust_info", silver.CLEAN_CUSTOMERS_SQL),
    ("crm_prd_info", silver.CLEAN_PRODUCTS_SQL),
    ("crm_sales_details", silver.CLEAN_SALES_SQL),
    ("erp_cust_az12", silver.CLEAN_DEMOGRAPHICS_SQL),
    ("erp_loc_a101", silver.CLEAN_LOCATIONS_SQL),
    ("erp_px_cat_g1v2", silver.CLEAN_CATEGORIES_SQL),
]


@pytest.mark.parametrize("table,sql", SILVER_CASES)
def test_silver_matches_duckdb(odd_run, odd_duck, table, sql):
    assert_matches_sql(odd_run.silver(table), odd_duck, sql)


def test_typed_load_matches_duckdb(odd_run, odd_duck):
    typed = silver.typed_load(odd_run.raw["crm_sales_details"], "crm_sales_details")
    assert_matches_sql(typed, odd_duck, silver.TYPED_SALES_SQL)


@pytest.mark.parametrize(
    "name,sql",
    [
        ("dim_customers", gold.BUILD_DIM_CUSTOMERS_SQL),
        ("dim_products", gold.BUILD_DIM_PRODUCTS_SQL),
        ("fact_sales", gold.BUILD_FACT_SALES_SQL),
    ],
)
def test_gold_matches_duckdb(odd_run, odd_duck, name, sql):
    assert_matches_sql(getattr(odd_run, name)(), odd_duck, sql)


def test_silver_invariants(odd_run):
    customers = odd_run.silver("crm_cust_info")
    assert customers.count() == customers.select("cst_id").distinct().count()
    for table in ("crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"):
        assert odd_run.silver(table).count() == odd_run.raw[table].count()
    # Each raw product key has exactly one open version among its dated versions
    # (a version followed by an undated one also ends in NULL).
    products = odd_run.silver("crm_prd_info").withColumn("raw_key", F.concat_ws("|", "cat_id", "prd_key"))
    dated_open = products.where(F.col("prd_end_dt").isNull() & F.col("prd_start_dt").isNotNull())
    per_key = dated_open.groupBy("raw_key").count()
    assert per_key.where("count > 1").count() == 0


def test_surrogate_keys_are_dense(odd_run):
    for dim, key in (("dim_customers", "customer_key"), ("dim_products", "product_number")):
        df = getattr(odd_run, dim)()
        stats = df.agg(F.min(key), F.max(key), F.countDistinct(key), F.count(F.lit(1))).first()
        assert tuple(stats) == (1, stats[3], stats[3], stats[3])


def test_customer_keys_follow_customer_ids(odd_run):
    rows = odd_run.dim_customers().select("customer_id", "customer_key").orderBy("customer_id").collect()
    assert [r.customer_key for r in rows] == list(range(1, len(rows) + 1))


def test_gold_survives_repartitioning_and_rerun(spark, odd_dir, odd_run):
    raw = {t: df.repartition(13) for t, df in read_raw_tables(spark, odd_dir).items()}
    again = RunContext(spark, raw, LOADED_AT, AS_OF)
    for name in ("dim_customers", "dim_products", "fact_sales"):
        a = sorted(map(tuple, getattr(odd_run, name)().collect()), key=str)
        b = sorted(map(tuple, getattr(again, name)().collect()), key=str)
        assert a == b


def _small_run(spark, tables):
    from starforge.schemas import RAW_COLUMNS, raw_schema

    raw = {t: spark.createDataFrame(tables.get(t, []), raw_schema(t)) for t in RAW_COLUMNS}
    return RunContext(spark, raw, LOADED_AT, AS_OF)


def test_newest_customer_row_wins(spark):
    # Made-up customer rows: id 1 three times, one row without an id.
    run = _small_run(
        spark,
        {
            "crm_cust_info": [
                ("1", "CK1", "Old", "A", "S", "F", "2020-01-01"),
                (" 01", "CK1", "New", "A", "S", "F", "2021-01-01\r"),
                ("1", "CK1", "Undated", "A", "S", "F", None),
                (None, "XX1", "Nobody", "B", "M", "M", "2022-01-01"),
            ]
        },
    )
    rows = run.silver("crm_cust_info").collect()
    assert len(rows) == 1 and rows[0].cst_firstname == "New" and rows[0].cst_id == 1


def test_validity_ends_and_refiled_products(spark):
    # Made-up product versions: one product filed under two category prefixes.
    run = _small_run(
        spark,
        {
            "crm_prd_info": [
                ("1", "AA-01-P1", "n", "10", "M", "2011-07-01", None),
                ("2", "AA-01-P1", "n", "11", "M", "2012-07-01", "2010-12-31"),
                ("3", "BB-01-P1", "n", "12", "R", "2012-07-01", None),
            ],
            "crm_sales_details": [("SO1", "P1", "7", "20130101", "20130105", "20130110", "20", "2", "10")],
        },
    )
    ends = {r.prd_id: r.prd_end_dt for r in run.silver("crm_prd_info").collect()}
    assert str(ends[1]) == "2012-07-01" and ends[2] is None and ends[3] is None
    assert run.dim_products().count() == 2
    fact = run.fact_sales().collect()
    assert len(fact) == 2 and all(r.customer_key is None for r in fact)


def test_customer_with_two_locations_gets_one_row(spark):
    # Made-up customers and ERP rows.
    run = _small_run(
        spark,
        {
            "crm_cust_info": [
                ("1", "CK1", "A", "A", "S", "F", "2020-01-01"),
                ("2", "CK2", "B", "B", "M", None, "2020-01-01"),
            ],
            "erp_loc_a101": [("CK-1", "DE"), ("CK-1", "Zeta")],
            "erp_cust_az12": [("NASCK2", "1980-01-01", "male "), ("NASCK2", "1981-01-01", "M")],
        },
    )
    rows = {r.customer_id: r for r in run.dim_customers().collect()}
    assert [rows[1].customer_key, rows[2].customer_key] == [1, 2]
    assert rows[1].country == "Germany" and rows[2].country is None
    assert rows[2].gender == "Male" and rows[1].gender == "Female"
