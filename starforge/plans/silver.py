"""Silver layer: cleansed, typed versions of the six raw extracts.

Each builder is a pure ``DataFrame -> DataFrame`` plan. Only customers shuffle
(one row per id); products shuffle on the raw key to rebuild validity ends;
sales, demographics, locations and categories are single projections that
stay inside one whole-stage-codegen span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions import (
    category_id_of,
    fill_missing,
    null_after,
    decode_gender_code,
    decode_marital_status,
    decode_product_line,
    derive_unit_price,
    normalize_country,
    normalize_gender,
    parse_compact_date,
    parse_iso_date,
    parse_unsigned_id,
    parse_whole_number,
    product_code_of,
    remove_key_separator,
    repair_sales_amount,
    strip_key_prefix,
    strip_trailing_cr,
)
from starforge.operators.dedupe import latest_per_key
from starforge.operators.intervals import derive_validity_end
from starforge.operators.table_ops import drop_null_keys
from starforge.plans import sql_fragments as q
from starforge.schemas import RAW_COLUMNS, SILVER_SCHEMAS


def load_time(loaded_at: dt.datetime) -> Column:
    """The run's load time as a ``timestamp_ntz`` literal, independent of any time zone."""
    return F.lit(loaded_at.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz").alias("dwh_create_date")


def as_of_date(as_of: dt.date) -> Column:
    return F.lit(as_of.isoformat()).cast("date")


def _conform(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SILVER_SCHEMAS[table].fields])


# ---------------------------------------------------------------- customers


def parse_customers(raw: DataFrame) -> DataFrame:
    """Customer rows read and decoded, before choosing one row per id; unreadable ids are dropped."""
    parsed = raw.select(
        parse_unsigned_id(F.col("cst_id")).alias("cst_id"),
        F.rtrim("cst_key").alias("cst_key"),
        F.trim("cst_firstname").alias("cst_firstname"),
        F.trim("cst_lastname").alias("cst_lastname"),
        decode_marital_status(F.col("cst_marital_status")).alias("cst_marital_status"),
        decode_gender_code(F.col("cst_gndr")).alias("cst_gndr"),
        parse_iso_date(strip_trailing_cr(F.col("cst_create_date"))).alias("cst_create_date"),
    )
    return drop_null_keys(parsed, ["cst_id"])


# The newest create date wins and a missing date loses; the remaining columns
# only order rows tied on the date, so reruns keep the same row.
def customer_order() -> list[Column]:
    return [
        F.col("cst_create_date").desc_nulls_last(),
        *[
            F.col(c).asc_nulls_last()
            for c in ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")
        ],
    ]


def clean_customers(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """One row per readable customer id: the newest record, names trimmed, codes decoded."""
    latest = latest_per_key(parse_customers(raw), ["cst_id"], customer_order())
    return _conform(latest.select("*", load_time(loaded_at)), "crm_cust_info")


_CUSTOMER_ORDER_SQL = (
    "cst_create_date DESC NULLS LAST, cst_key ASC NULLS LAST, cst_firstname ASC NULLS LAST, "
    "cst_lastname ASC NULLS LAST, cst_marital_status ASC NULLS LAST, cst_gndr ASC NULLS LAST"
)


PARSED_CUSTOMERS_SQL = f"""
SELECT {q.unsigned_id('cst_id')} AS cst_id,
       rtrim(cst_key, ' ') AS cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'UNKNOWN' END
         AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'UNKNOWN' END AS cst_gndr,
       {q.iso_date(q.strip_cr('cst_create_date'))} AS cst_create_date
FROM crm_cust_info
"""


CLEAN_CUSTOMERS_SQL = f"""
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date,
       TIMESTAMP '__LOADED_AT__' AS dwh_create_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY {_CUSTOMER_ORDER_SQL}) AS rn
  FROM ({PARSED_CUSTOMERS_SQL}) p
  WHERE cst_id IS NOT NULL
) r
WHERE rn = 1
"""


# ---------------------------------------------------------------- products


_RAW_KEY = "__raw_prd_key"


def clean_products(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Product versions with the raw key split, cost defaulted, line decoded and end dates rebuilt.

    The source's end date is ignored: a version ends where the next version of
    the same raw key starts.
    """
    parsed = raw.select(
        parse_unsigned_id(F.col("prd_id")).alias("prd_id"),
        category_id_of(F.col("prd_key")).alias("cat_id"),
        product_code_of(F.col("prd_key")).alias("prd_key"),
        F.col("prd_nm"),
        fill_missing(parse_whole_number(F.col("prd_cost")), 0).cast("bigint").alias("prd_cost"),
        decode_product_line(F.col("prd_line")).alias("prd_line"),
        parse_iso_date(F.col("prd_start_dt")).alias("prd_start_dt"),
        F.col("prd_key").alias(_RAW_KEY),
    )
    ties = [F.col(c).asc_nulls_last() for c in ("prd_id", "prd_nm", "prd_cost", "prd_line")]
    rebuilt = derive_validity_end(parsed, [_RAW_KEY], "prd_start_dt", "prd_end_dt", ties)
    return _conform(rebuilt.select("*", load_time(loaded_at)), "crm_prd_info")


CLEAN_PRODUCTS_SQL = f"""
SELECT prd_id, cat_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt,
       lead(prd_start_dt) OVER (PARTITION BY raw_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS LAST,
                                prd_nm ASC NULLS LAST, prd_cost ASC NULLS LAST, prd_line ASC NULLS LAST) AS prd_end_dt,
       TIMESTAMP '__LOADED_AT__' AS dwh_create_date
FROM (
  SELECT {q.unsigned_id('prd_id')} AS prd_id,
         replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
         substring(prd_key, 7) AS prd_key,
         prd_nm,
         coalesce({q.whole_number('prd_cost')}, 0) AS prd_cost,
         CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other sales'
              WHEN 'T' THEN 'Touring' ELSE 'UNKOWN' END AS prd_line,
         {q.iso_date('prd_start_dt')} AS prd_start_dt,
         prd_key AS raw_key
  FROM crm_prd_info
) p
"""


# ---------------------------------------------------------------- sales


def clean_sales(raw: DataFrame, loaded_at: dt.datetime | None) -> DataFrame:
    """Order lines with dates parsed, ids and measures typed, sales and price repaired.

    One projection: both repairs read the original values, and the plan has no
    shuffle. Without ``loaded_at`` the load stamp is left out.
    """
    s = parse_whole_number(F.col("sls_sales"))
    qty = parse_whole_number(F.col("sls_quantity"))
    p = parse_whole_number(F.col("sls_price"))
    typed = raw.select(
        F.col("sls_ord_num"),
        F.rtrim("sls_prd_key").alias("sls_prd_key"),
        parse_unsigned_id(F.col("sls_cust_id")).alias("sls_cust_id"),
        parse_compact_date(F.col("sls_ord_dt")).alias("sls_ord_dt"),
        parse_compact_date(F.col("sls_ship_dt")).alias("sls_ship_dt"),
        parse_compact_date(F.col("sls_due_dt")).alias("sls_due_dt"),
        s.alias("__s"),
        qty.alias("sls_quantity"),
        p.alias("__p"),
    )
    s, qty, p = F.col("__s"), F.col("sls_quantity"), F.col("__p")
    cols = [
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        "sls_ord_dt",
        "sls_ship_dt",
        "sls_due_dt",
        repair_sales_amount(s, qty, p).alias("sls_sales"),
        "sls_quantity",
        derive_unit_price(s, qty, p).alias("sls_price"),
    ]
    if loaded_at is None:
        return typed.select(*cols)
    return _conform(typed.select(*cols, load_time(loaded_at)), "crm_sales_details")


SALES_COLUMNS = [f.name for f in SILVER_SCHEMAS["crm_sales_details"].fields if f.name != "dwh_create_date"]


CLEAN_SALES_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_ord_dt, sls_ship_dt, sls_due_dt,
       CASE WHEN s IS NULL OR s <= 0 OR s <> q * abs(p) THEN q * abs(p) ELSE s END AS sls_sales,
       q AS sls_quantity,
       CASE WHEN p IS NULL OR p <= 0 THEN (CASE WHEN q <> 0 THEN s // q END) ELSE p END AS sls_price,
       TIMESTAMP '__LOADED_AT__' AS dwh_create_date
FROM (
  SELECT sls_ord_num,
         rtrim(sls_prd_key, ' ') AS sls_prd_key,
         {q.unsigned_id('sls_cust_id')} AS sls_cust_id,
         {q.compact_date('sls_ord_dt')} AS sls_ord_dt,
         {q.compact_date('sls_ship_dt')} AS sls_ship_dt,
         {q.compact_date('sls_due_dt')} AS sls_due_dt,
         {q.whole_number('sls_sales')} AS s,
         {q.whole_number('sls_quantity')} AS q,
         {q.whole_number('sls_price')} AS p
  FROM crm_sales_details
) x
"""


# ---------------------------------------------------------------- ERP


def conformed_demographic_id(cid: Column) -> Column:
    """ERP demographic customer number as the CRM key: one leading NAS dropped, trailing spaces removed."""
    return F.rtrim(strip_key_prefix(cid))


def conformed_location_id(cid: Column) -> Column:
    """ERP location customer number as the CRM key: every ``-`` and trailing spaces removed."""
    return F.rtrim(remove_key_separator(cid))


def clean_demographics(raw: DataFrame, loaded_at: dt.datetime, as_of: dt.date) -> DataFrame:
    """Birthdates and genders keyed by the conformed customer number; future birthdates become NULL."""
    bdate = parse_iso_date(F.col("bdate"))
    return _conform(
        raw.select(
            conformed_demographic_id(F.col("cid")).alias("cid"),
            null_after(bdate, as_of_date(as_of)).alias("bdate"),
            normalize_gender(F.col("gen")).alias("gen"),
            load_time(loaded_at),
        ),
        "erp_cust_az12",
    )


CLEAN_DEMOGRAPHICS_SQL = f"""
SELECT rtrim(regexp_replace(cid, '^[Nn][Aa][Ss]', ''), ' ') AS cid,
       CASE WHEN b <= DATE '__AS_OF__' THEN b END AS bdate,
       CASE upper(trim({q.strip_cr('gen')}, ' ')) WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female'
            WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' ELSE 'UNKOWN' END AS gen,
       TIMESTAMP '__LOADED_AT__' AS dwh_create_date
FROM (SELECT *, {q.iso_date('bdate')} AS b FROM erp_cust_az12) d
"""


def clean_locations(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Countries keyed by the conformed customer number; codes become names, blanks unknown."""
    return _conform(
        raw.select(
            conformed_location_id(F.col("cid")).alias("cid"),
            normalize_country(F.col("cntry")).alias("cntry"),
            load_time(loaded_at),
        ),
        "erp_loc_a101",
    )


CLEAN_LOCATIONS_SQL = f"""
SELECT rtrim(replace(cid, '-', ''), ' ') AS cid,
       CASE WHEN coalesce(c, '') = '' THEN 'UNKOWN'
            WHEN upper(c) = 'DE' THEN 'Germany'
            WHEN upper(c) IN ('US', 'USA') THEN 'United States'
            ELSE c END AS cntry,
       TIMESTAMP '__LOADED_AT__' AS dwh_create_date
FROM (SELECT *, trim({q.strip_cr('cntry')}, ' ') AS c FROM erp_loc_a101) l
"""


def clean_categories(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """The category list copied unchanged, with the load time."""
    return _conform(raw.select("*", load_time(loaded_at)), "erp_px_cat_g1v2")


CLEAN_CATEGORIES_SQL = """
SELECT id, cat, subcat, maintetance, TIMESTAMP '__LOADED_AT__' AS dwh_create_date FROM erp_px_cat_g1v2
"""


# ---------------------------------------------------------------- typed load

# Columns the typed load reads as numbers, ISO dates and compact dates; the rest stay text.
TYPED_NUMBERS = {"cst_id", "prd_id", "prd_cost", "sls_cust_id", "sls_sales", "sls_quantity", "sls_price"}
TYPED_ISO_DATES = {"cst_create_date", "prd_start_dt", "prd_end_dt", "bdate"}
TYPED_COMPACT_DATES = {"sls_ord_dt", "sls_ship_dt", "sls_due_dt"}


def typed_column(name: str) -> Column:
    c = F.col(name)
    if name in TYPED_NUMBERS:
        return parse_whole_number(c).alias(name)
    if name in TYPED_ISO_DATES:
        return parse_iso_date(c).alias(name)
    if name in TYPED_COMPACT_DATES:
        return parse_compact_date(c, trim_leading=True).alias(name)
    return F.trim(c).alias(name)


def typed_load(raw: DataFrame, table: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Every column trimmed and safely typed; one typed row per raw row, no filter, no deduplication."""
    cols = [typed_column(c) for c in RAW_COLUMNS[table]]
    if loaded_at is not None:
        cols.append(load_time(loaded_at))
    return raw.select(*cols)


TYPED_SALES_SQL = f"""
SELECT trim(sls_ord_num, ' ') AS sls_ord_num,
       trim(sls_prd_key, ' ') AS sls_prd_key,
       {q.whole_number('sls_cust_id')} AS sls_cust_id,
       {q.compact_date('sls_ord_dt', True)} AS sls_ord_dt,
       {q.compact_date('sls_ship_dt', True)} AS sls_ship_dt,
       {q.compact_date('sls_due_dt', True)} AS sls_due_dt,
       {q.whole_number('sls_sales')} AS sls_sales,
       {q.whole_number('sls_quantity')} AS sls_quantity,
       {q.whole_number('sls_price')} AS sls_price
FROM crm_sales_details
"""


def build_silver_table(
    table: str, raw: dict[str, DataFrame], loaded_at: dt.datetime, as_of: dt.date
) -> DataFrame:
    """The silver plan of one table."""
    source = raw[table]
    if table == "crm_cust_info":
        return clean_customers(source, loaded_at)
    if table == "crm_prd_info":
        return clean_products(source, loaded_at)
    if table == "crm_sales_details":
        return clean_sales(source, loaded_at)
    if table == "erp_cust_az12":
        return clean_demographics(source, loaded_at, as_of)
    if table == "erp_loc_a101":
        return clean_locations(source, loaded_at)
    if table == "erp_px_cat_g1v2":
        return clean_categories(source, loaded_at)
    raise KeyError(table)


def build_silver(raw: dict[str, DataFrame], loaded_at: dt.datetime, as_of: dt.date) -> dict[str, DataFrame]:
    """All six silver plans of one run, keyed by table name; none depends on another."""
    return {t: build_silver_table(t, raw, loaded_at, as_of) for t in raw}
