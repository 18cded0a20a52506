"""Jobs that write the warehouse: landing, silver and gold refreshes, repairs and the check suite.

Every write replaces a table's contents and every table of a run carries the
same load time, so a run stopped at any point and started again ends in the
same tables as an uninterrupted one.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starforge.functions import parse_iso_date
from starforge.operators.lookup import sent_if_small
from starforge.operators.table_ops import RetypeError, add_load_timestamp, retype_column, update_where
from starforge.plans import gold as gold_sql
from starforge.plans import quality
from starforge.plans import silver as silver_sql
from starforge.plans.context import RunContext
from starforge.plans.silver import build_silver_table, typed_load
from starforge.schemas import GOLD_TABLES, RAW_TABLES
from starforge.sources.csv_extracts import read_csv_extract
from starforge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)
T = TypeVar("T")


def run_concurrently(tasks: dict[str, Callable[[], T]]) -> dict[str, T]:
    """Run independent Spark actions from several driver threads, so small jobs share the cluster.

    Each task is a whole write (its own Spark job); the scheduler runs them
    side by side instead of leaving executors idle between small jobs. The
    first failure is raised after all tasks have finished.
    """
    if len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


COUNTS_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])


def _counts(spark: SparkSession, counts: list[tuple[str, int]], schema: StructType = COUNTS_SCHEMA) -> DataFrame:
    """A small DataFrame of per-table counts (one row per table, never per data row)."""
    return spark.createDataFrame(counts, schema)


# ---------------------------------------------------------------- raw layer


def land_raw_extracts(spark: SparkSession, extract_paths: dict[str, str], warehouse: Warehouse) -> DataFrame:
    """Land each CSV extract as an all-text raw table, replacing earlier contents.

    A header that differs from the schema or a line with the wrong number of
    fields fails that extract's load, and its last good table stays.
    """
    warehouse.create_layer("raw")

    def land(table: str) -> int:
        return warehouse.write("raw", table, read_csv_extract(spark, extract_paths[table], table)).count()

    landed = run_concurrently({t: (lambda t=t: land(t)) for t in RAW_TABLES})
    counts = [(t, landed[t]) for t in RAW_TABLES]
    return _counts(spark, counts, StructType([StructField("table_name", StringType()), StructField("rows_landed", LongType())]))


def patch_create_dates(run: RunContext) -> DataFrame:
    """Raw customers with an 11-character create date cut to 10 characters, written as a new raw table.

    Length ignores trailing spaces, so a date followed by a stray CR loses the
    CR. The original raw table is not touched.
    """
    raw = run.raw["crm_cust_info"]
    trimmed = F.rtrim("cst_create_date")
    patched = update_where(raw, F.length(trimmed) == 11, {"cst_create_date": F.substring(trimmed, 1, 10)})
    return run.warehouse.write("raw", "crm_cust_info_patched", patched)


PATCH_CREATE_DATES_SQL = """
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
       CASE WHEN length(rtrim(cst_create_date, ' ')) = 11 THEN substring(rtrim(cst_create_date, ' '), 1, 10)
            ELSE cst_create_date END AS cst_create_date
FROM crm_cust_info
"""


def unconvertible_birthdates(raw: DataFrame) -> DataFrame:
    """Rows whose present birthdate is not exactly a real ``yyyy-MM-dd`` date after trimming."""
    b = F.col("bdate")
    return raw.where(b.isNotNull() & parse_iso_date(b, prefix=False).isNull()).select("cid", "bdate")


def retype_birthdate(run: RunContext) -> DataFrame:
    """Retype the raw birthdate column to ``date`` when every value converts; return the values that do not.

    When some value does not convert, nothing is written and the raw table
    stays as it was; the returned rows say why.
    """
    raw = run.raw["erp_cust_az12"]
    bad = unconvertible_birthdates(raw)
    if bad.isEmpty():
        retyped = raw.withColumn("bdate", parse_iso_date(F.col("bdate"), prefix=False))
        run.warehouse.write("raw", "erp_cust_az12_typed", retyped)
    else:
        log.warning("birthdate retype refused: some values do not convert")
    return bad


class RetypeRefused(RuntimeError):
    """Raised by :func:`retype_birthdate_strict` when a value does not convert."""


def retype_birthdate_strict(run: RunContext) -> DataFrame:
    """As :func:`retype_birthdate`, but fail when a value does not convert; returns the retyped table."""
    raw = run.raw["erp_cust_az12"]
    try:
        retyped = retype_column(raw, "bdate", parse_iso_date(F.col("bdate"), prefix=False))
    except RetypeError as err:
        raise RetypeRefused(str(err)) from err
    return run.warehouse.write("raw", "erp_cust_az12_typed", retyped)


RETYPE_BIRTHDATE_SQL = """
SELECT cid, bdate FROM erp_cust_az12
WHERE bdate IS NOT NULL AND NOT coalesce(
  regexp_matches(trim(bdate, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
  AND try_strptime(trim(bdate, ' '), '%Y-%m-%d') IS NOT NULL, false)
"""


# ---------------------------------------------------------------- silver


def write_silver(run: RunContext, table: str) -> DataFrame:
    """Cleanse one extract into its silver table, replacing contents; returns the written table."""
    rows = build_silver_table(table, run.raw, run.loaded_at, run.as_of)
    if table == "crm_cust_info":  # choosing one row per id has sorted them already
        rows = rows.sortWithinPartitions("cst_id")
    return run.warehouse.write("silver", table, rows)


def clean_customers(run: RunContext) -> DataFrame:
    return write_silver(run, "crm_cust_info")


def clean_products(run: RunContext) -> DataFrame:
    return write_silver(run, "crm_prd_info")


def clean_sales(run: RunContext) -> DataFrame:
    return write_silver(run, "crm_sales_details")


def clean_demographics(run: RunContext) -> DataFrame:
    return write_silver(run, "erp_cust_az12")


def clean_locations(run: RunContext) -> DataFrame:
    return write_silver(run, "erp_loc_a101")


def clean_categories(run: RunContext) -> DataFrame:
    return write_silver(run, "erp_px_cat_g1v2")


def write_silver_layer(run: RunContext) -> dict[str, DataFrame]:
    """Write all six silver tables; the run reads the written tables from then on."""
    run.warehouse.create_layer("silver")
    written = run_concurrently({t: (lambda t=t: write_silver(run, t)) for t in RAW_TABLES})
    run.adopt("silver", written)
    return written


def refresh_silver(run: RunContext) -> DataFrame:
    """Rewrite all six silver tables with one load time and as-of date; returns rows per table."""
    written = write_silver_layer(run)
    counts = run_concurrently({t: written[t].count for t in RAW_TABLES})
    return _counts(run.spark, [(t, counts[t]) for t in RAW_TABLES])


def typed_load_tables(run: RunContext) -> DataFrame:
    """Trim and type every raw column into six typed tables; returns the typed sales rows."""
    run.warehouse.create_layer("typed")
    run_concurrently(
        {t: (lambda t=t: run.warehouse.write("typed", t, typed_load(run.raw[t], t, run.loaded_at))) for t in RAW_TABLES}
    )
    return run.warehouse.read("typed", "crm_sales_details").drop("dwh_create_date")


def customer_lookup(run: RunContext, customer_id: int = 10001) -> DataFrame:
    """The silver record of one customer, or no row; cleanses the customers first where no silver table exists.

    The table's files are sorted by id, so the scan skips all pages but those
    that can hold it.
    """
    if not run.warehouse.exists("silver", "crm_cust_info"):
        clean_customers(run)
    return run.warehouse.read("silver", "crm_cust_info").where(F.col("cst_id") == F.lit(customer_id).cast("bigint"))


# ---------------------------------------------------------------- gold


def write_gold_layer(run: RunContext) -> dict[str, DataFrame]:
    """Write both dimensions, then the fact joined to the written keys, and switch to all three together.

    The run reads the written tables from then on, so the fact's surrogate keys
    are exactly those of the dimensions beside it.
    """
    from starforge.plans.gold import build_dim_customers, build_dim_products, build_fact_sales

    wh = run.warehouse
    wh.create_layer("gold")
    versions = run_concurrently(
        {
            "dim_customers": lambda: wh.stage(
                "gold",
                "dim_customers",
                build_dim_customers(run.silver("crm_cust_info"), run.silver("erp_cust_az12"), run.silver("erp_loc_a101")),
            ),
            "dim_products": lambda: wh.stage(
                "gold", "dim_products", build_dim_products(run.silver("crm_prd_info"), run.silver("erp_px_cat_g1v2"))
            ),
        }
    )
    written = {name: wh.staged("gold", name, version) for name, version in versions.items()}
    fact = build_fact_sales(run.silver("crm_sales_details"), sent_if_small(written["dim_products"]), written["dim_customers"])
    versions["fact_sales"] = wh.stage("gold", "fact_sales", fact)
    written["fact_sales"] = wh.staged("gold", "fact_sales", versions["fact_sales"])
    wh.switch("gold", versions)
    for name in GOLD_TABLES:
        wh.publish(name)
    run.adopt("gold", written)
    return written


def refresh_gold(run: RunContext) -> DataFrame:
    """Rebuild both dimensions and the fact from one silver snapshot and publish them by name."""
    written = write_gold_layer(run)
    return _counts(run.spark, [(name, written[name].count()) for name in GOLD_TABLES])


# ---------------------------------------------------------------- check suite


CHECKS = {
    "raw_customer_key_check": quality.raw_customer_key_check,
    "product_id_check": quality.product_id_check,
    "current_product_grain_check": quality.current_product_grain_check,
    "customer_join_grain_check": quality.customer_join_grain_check,
    "orphan_sales": quality.orphan_sales,
    "orphan_demographics": quality.orphan_demographics,
    "orphan_locations": quality.orphan_locations,
    "fact_foreign_key_check": quality.fact_foreign_key_check,
    "untrimmed_values": quality.untrimmed_values,
    "unparseable_create_dates": quality.unparseable_create_dates,
    "product_cost_check": quality.product_cost_check,
    "product_validity_order_check": quality.product_validity_order_check,
    "compact_order_date_check": quality.compact_order_date_check,
    "sales_date_sequence_check": quality.sales_date_sequence_check,
    "sales_measure_check": quality.sales_measure_check,
    "nonpositive_price_check": quality.nonpositive_price_check,
    "birthdate_range_check": quality.birthdate_range_check,
}


def quality_check_suite(run: RunContext, refresh_layers: bool = True) -> DataFrame:
    """Violation counts of every check in one job, kept in the ``quality_checks`` table with the load time.

    With ``refresh_layers`` the silver and gold tables are rewritten first and
    the checks read the written tables, so no cleansing rule runs twice. Each
    check becomes a one-row aggregate and the rows are unioned, so Spark runs
    all checks in a single job and no violating row leaves the executors.
    """
    if refresh_layers:
        write_silver_layer(run)
        write_gold_layer(run)
    parts = []
    for name, check in CHECKS.items():
        found = check(run)
        parts.append(found.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "violations"))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    counts = counts.select(
        "check_name", F.col("violations").cast("bigint").alias("violations"), (F.col("violations") == 0).alias("passed")
    )
    stamped = add_load_timestamp(counts, run.loaded_at)
    written = run.warehouse.write("gold", "quality_checks", stamped)
    return written.select("check_name", "violations", "passed")


def warehouse_refresh(
    spark: SparkSession,
    extract_paths: dict[str, str],
    warehouse: Warehouse,
    loaded_at: dt.datetime | None = None,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Land the extracts, refresh silver, rebuild gold and run the check suite, in that order.

    One load time and as-of date hold for the whole run. Every step replaces
    whole tables, so a restart after a stop reaches the same end state.
    """
    loaded_at = loaded_at or dt.datetime.now().replace(microsecond=0)
    as_of = as_of or loaded_at.date()
    landed = land_raw_extracts(spark, extract_paths, warehouse)
    raw = {t: warehouse.read("raw", t) for t in RAW_TABLES}
    run = RunContext(spark, raw, loaded_at, as_of, warehouse)
    silver = write_silver_layer(run)
    gold = write_gold_layer(run)
    quality_check_suite(run, refresh_layers=False).collect()
    rows = [("raw", r["table_name"], r["rows_landed"]) for r in landed.collect()]
    rows += [("silver", t, silver[t].count()) for t in RAW_TABLES]
    rows += [("gold", t, gold[t].count()) for t in GOLD_TABLES]
    schema = StructType(
        [StructField("layer", StringType()), StructField("table_name", StringType()), StructField("row_count", LongType())]
    )
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- DuckDB statements of the counts


def _count_sql(label: str, body: str, column: str = "row_count") -> str:
    return f"SELECT '{label}' AS table_name, count(*) AS {column} FROM ({body}) t"


REFRESH_SILVER_SQL = "\nUNION ALL\n".join(
    _count_sql(t, sql)
    for t, sql in (
        ("crm_cust_info", silver_sql.CLEAN_CUSTOMERS_SQL),
        ("crm_prd_info", silver_sql.CLEAN_PRODUCTS_SQL),
        ("crm_sales_details", silver_sql.CLEAN_SALES_SQL),
        ("erp_cust_az12", silver_sql.CLEAN_DEMOGRAPHICS_SQL),
        ("erp_loc_a101", silver_sql.CLEAN_LOCATIONS_SQL),
        ("erp_px_cat_g1v2", silver_sql.CLEAN_CATEGORIES_SQL),
    )
)


REFRESH_GOLD_SQL = gold_sql.GOLD_CTES + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in GOLD_TABLES
)


QUALITY_CHECK_SUITE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, count(*) AS violations, count(*) = 0 AS passed "
    f"FROM ({getattr(quality, name.upper() + '_SQL')}) c"
    for name in CHECKS
)
