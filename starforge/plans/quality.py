"""Data-quality checks: each returns the violating rows; an empty result passes.

Checks read the raw extracts, the silver plans or the gold plans of one run.
Key and grain checks are grouped counts with map-side partial aggregation, so
a hot key is combined before it moves; referential checks are anti joins
against distinct keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import normalize_gender, parse_iso_date, parse_unsigned_id, parse_whole_number
from starforge.operators.checks import check_primary_key, check_unique_grain, distinct_values
from starforge.operators.orphans import find_orphans
from starforge.operators.table_ops import sort_report
from starforge.plans import sql_fragments as q
from starforge.plans.context import RunContext
from starforge.plans.gold import GOLD_CTES, current_products_with_categories
from starforge.plans.silver import (
    CLEAN_CATEGORIES_SQL,
    CLEAN_CUSTOMERS_SQL,
    CLEAN_DEMOGRAPHICS_SQL,
    CLEAN_LOCATIONS_SQL,
    CLEAN_PRODUCTS_SQL,
    CLEAN_SALES_SQL,
    conformed_demographic_id,
    conformed_location_id,
)
from starforge.session import materialize

OLDEST_PLAUSIBLE_BIRTHDATE = "1924-01-01"


def raw_customer_key_check(run: RunContext) -> DataFrame:
    """Raw customer ids, exactly as given, that are NULL or appear more than once."""
    return check_primary_key(run.raw["crm_cust_info"].select("cst_id"), ["cst_id"])


RAW_CUSTOMER_KEY_CHECK_SQL = """
SELECT cst_id, count(*) AS row_count FROM crm_cust_info GROUP BY cst_id
HAVING cst_id IS NULL OR count(*) > 1
"""


def product_id_check(run: RunContext) -> DataFrame:
    """Cleansed product-version ids that are NULL or repeated."""
    return check_primary_key(run.silver("crm_prd_info").select("prd_id"), ["prd_id"])


PRODUCT_ID_CHECK_SQL = f"""
SELECT prd_id, count(*) AS row_count FROM ({CLEAN_PRODUCTS_SQL}) p GROUP BY prd_id
HAVING prd_id IS NULL OR count(*) > 1
"""


def current_product_grain_check(run: RunContext) -> DataFrame:
    """Product keys with more than one product-dimension row (they would multiply fact rows)."""
    rows = current_products_with_categories(run.silver("crm_prd_info"), run.silver("erp_px_cat_g1v2"))
    return check_unique_grain(rows.select("product_key"), ["product_key"])


CURRENT_PRODUCT_GRAIN_CHECK_SQL = (
    GOLD_CTES + "SELECT product_key, count(*) AS row_count FROM dim_products GROUP BY product_key HAVING count(*) > 1"
)


def customer_join_grain_check(run: RunContext) -> DataFrame:
    """Customers whose ERP matches would give more than one row before deduplication.

    Matches are counted per customer number on each side first, so the check
    never materialises the multiplied rows.
    """
    demo = run.silver("erp_cust_az12").groupBy("cid").agg(F.count(F.lit(1)).alias("__d"))
    loc = run.silver("erp_loc_a101").groupBy("cid").agg(F.count(F.lit(1)).alias("__l"))
    cust = run.silver("crm_cust_info").select("cst_id", "cst_key")
    joined = cust.join(demo, cust["cst_key"] == demo["cid"], "left").drop("cid")
    joined = joined.join(loc, joined["cst_key"] == loc["cid"], "left")
    rows = F.greatest(F.coalesce("__d", F.lit(0)), F.lit(1)) * F.greatest(F.coalesce("__l", F.lit(0)), F.lit(1))
    return joined.select("cst_id", rows.cast("bigint").alias("row_count")).where(F.col("row_count") > 1)


CUSTOMER_JOIN_GRAIN_CHECK_SQL = f"""
WITH c AS ({CLEAN_CUSTOMERS_SQL}), d AS ({CLEAN_DEMOGRAPHICS_SQL}), l AS ({CLEAN_LOCATIONS_SQL})
SELECT c.cst_id, count(*) AS row_count
FROM c LEFT JOIN d ON c.cst_key = d.cid LEFT JOIN l ON c.cst_key = l.cid
GROUP BY c.cst_id HAVING count(*) > 1
"""


def orphan_sales(run: RunContext) -> DataFrame:
    """Raw order lines whose readable customer id is no cleansed customer id."""
    raw = run.raw["crm_sales_details"]
    customers = run.silver("crm_cust_info")
    return find_orphans(raw, parse_unsigned_id(F.col("sls_cust_id")), customers, F.col("cst_id"))


ORPHAN_SALES_SQL = f"""
SELECT s.* FROM crm_sales_details s
WHERE {q.unsigned_id('s.sls_cust_id')} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({CLEAN_CUSTOMERS_SQL}) c WHERE c.cst_id = {q.unsigned_id('s.sls_cust_id')})
"""


def orphan_demographics(run: RunContext) -> DataFrame:
    """Raw ERP demographic rows whose conformed number is no cleansed customer key."""
    raw = run.raw["erp_cust_az12"].withColumn("conformed_cid", conformed_demographic_id(F.col("cid")))
    return find_orphans(raw, F.col("conformed_cid"), run.silver("crm_cust_info"), F.col("cst_key"))


ORPHAN_DEMOGRAPHICS_SQL = f"""
SELECT cid, bdate, gen, conformed_cid FROM (
  SELECT *, rtrim(regexp_replace(cid, '^[Nn][Aa][Ss]', ''), ' ') AS conformed_cid FROM erp_cust_az12) d
WHERE conformed_cid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({CLEAN_CUSTOMERS_SQL}) c WHERE c.cst_key = d.conformed_cid)
"""


def orphan_locations(run: RunContext) -> DataFrame:
    """Raw ERP location rows whose conformed number is no raw CRM customer key."""
    raw = run.raw["erp_loc_a101"].withColumn("conformed_cid", conformed_location_id(F.col("cid")))
    return find_orphans(raw, F.col("conformed_cid"), run.raw["crm_cust_info"], F.rtrim("cst_key"))


ORPHAN_LOCATIONS_SQL = """
SELECT cid, cntry, conformed_cid FROM (
  SELECT *, rtrim(replace(cid, '-', ''), ' ') AS conformed_cid FROM erp_loc_a101) l
WHERE conformed_cid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM crm_cust_info c WHERE rtrim(c.cst_key, ' ') = l.conformed_cid)
"""


def flag_missing_references(fact: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Fact rows with ``missing_product`` / ``missing_customer`` flags; rows with no flag set are dropped.

    The numbers that a dimension lacks are found among the fact's different
    numbers first. They are few or none in a sound warehouse, so the fact's rows
    can meet them without being moved.
    """
    flags = {}
    for flag, dimension, key in (("missing_product", dim_products, "product_number"), ("missing_customer", dim_customers, "customer_key")):
        unknown = fact.select(key).where(F.col(key).isNotNull()).distinct().join(dimension.select(key), key, "left_anti")
        flags[flag] = key, materialize(unknown.select(F.col(key).alias(f"__{flag}")), "unknown-references")
    flagged = fact
    for flag, (key, unknown) in flags.items():
        flagged = flagged.join(unknown, F.col(key) == F.col(f"__{flag}"), "left")
    missing = [(F.col(key).isNull() | F.col(f"__{flag}").isNotNull()).alias(flag) for flag, (key, _) in flags.items()]
    return flagged.select(*fact.columns, *missing).where(F.col("missing_product") | F.col("missing_customer"))


def fact_foreign_key_check(run: RunContext) -> DataFrame:
    """Fact rows that reference no product or no customer of the dimensions."""
    return flag_missing_references(run.fact_sales(), run.dim_products(), run.dim_customers())


FACT_FOREIGN_KEY_CHECK_SQL = GOLD_CTES + """
SELECT f.*,
       NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_number = f.product_number) AS missing_product,
       NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key) AS missing_customer
FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_number = f.product_number)
   OR NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key)
"""


def untrimmed_values(run: RunContext) -> DataFrame:
    """Silver first names, product names and categories with a space at either end."""
    sources = [
        ("first_name", run.silver("crm_cust_info"), "cst_firstname"),
        ("product_name", run.silver("crm_prd_info"), "prd_nm"),
        ("category", run.silver("erp_px_cat_g1v2"), "cat"),
    ]
    parts = [
        df.select(F.lit(label).alias("column_name"), F.col(c).alias("value")).where(F.col(c) != F.trim(F.col(c)))
        for label, df, c in sources
    ]
    values = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


UNTRIMMED_VALUES_SQL = f"""
SELECT column_name, value, count(*) AS row_count FROM (
  SELECT 'first_name' AS column_name, cst_firstname AS value FROM ({CLEAN_CUSTOMERS_SQL}) c
  WHERE cst_firstname <> trim(cst_firstname, ' ')
  UNION ALL
  SELECT 'product_name', prd_nm FROM ({CLEAN_PRODUCTS_SQL}) p WHERE prd_nm <> trim(prd_nm, ' ')
  UNION ALL
  SELECT 'category', cat FROM ({CLEAN_CATEGORIES_SQL}) k WHERE cat <> trim(cat, ' ')
) v GROUP BY column_name, value
"""


def unparseable_create_dates(run: RunContext) -> DataFrame:
    """Present raw create dates that are not exactly a real ``yyyy-MM-dd`` date after trimming."""
    raw = run.raw["crm_cust_info"]
    d = F.col("cst_create_date")
    return raw.where(d.isNotNull() & parse_iso_date(d, prefix=False).isNull()).select(
        "cst_id", "cst_create_date", F.length(F.rtrim(d)).alias("date_length")
    )


UNPARSEABLE_CREATE_DATES_SQL = f"""
SELECT cst_id, cst_create_date, CAST(length(rtrim(cst_create_date, ' ')) AS INTEGER) AS date_length
FROM crm_cust_info
WHERE cst_create_date IS NOT NULL AND {q.exact_iso_date('cst_create_date')} IS NULL
"""


def product_cost_check(run: RunContext) -> DataFrame:
    """Cleansed product versions with a negative or missing cost."""
    p = run.silver("crm_prd_info")
    return p.where((F.col("prd_cost") < 0) | F.col("prd_cost").isNull()).select("prd_id", "prd_key", "prd_cost")


PRODUCT_COST_CHECK_SQL = f"""
SELECT prd_id, prd_key, prd_cost FROM ({CLEAN_PRODUCTS_SQL}) p WHERE prd_cost < 0 OR prd_cost IS NULL
"""


def product_validity_order_check(run: RunContext) -> DataFrame:
    """Raw product versions whose source end date is before their start date."""
    raw = run.raw["crm_prd_info"]
    return raw.where(parse_iso_date(F.col("prd_end_dt")) < parse_iso_date(F.col("prd_start_dt")))


PRODUCT_VALIDITY_ORDER_CHECK_SQL = f"""
SELECT * FROM crm_prd_info WHERE {q.iso_date('prd_end_dt')} < {q.iso_date('prd_start_dt')}
"""


def compact_order_date_check(run: RunContext) -> DataFrame:
    """Raw order dates that are zero, negative or not eight characters long."""
    d = F.col("sls_ord_dt")
    bad = (parse_whole_number(d) <= 0) | (F.length(F.rtrim(d)) != 8)
    return run.raw["crm_sales_details"].where(d.isNotNull() & bad).select("sls_ord_num", "sls_ord_dt")


COMPACT_ORDER_DATE_CHECK_SQL = f"""
SELECT sls_ord_num, sls_ord_dt FROM crm_sales_details
WHERE sls_ord_dt IS NOT NULL
  AND (coalesce({q.whole_number('sls_ord_dt')} <= 0, false) OR length(rtrim(sls_ord_dt, ' ')) <> 8)
"""


def sales_date_sequence_check(run: RunContext) -> DataFrame:
    """Cleansed lines ordered after their ship date or after their due date."""
    s = run.silver("crm_sales_details")
    bad = (F.col("sls_ord_dt") > F.col("sls_ship_dt")) | (F.col("sls_ord_dt") > F.col("sls_due_dt"))
    return s.where(bad).select("sls_ord_num", "sls_prd_key", "sls_ord_dt", "sls_ship_dt", "sls_due_dt")


SALES_DATE_SEQUENCE_CHECK_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_ord_dt, sls_ship_dt, sls_due_dt FROM ({CLEAN_SALES_SQL}) s
WHERE sls_ord_dt > sls_ship_dt OR sls_ord_dt > sls_due_dt
"""


def _measure_violations(run: RunContext) -> DataFrame:
    """Distinct violating triples.

    The violation flag is computed beside the repaired values and aggregated
    with the triple, and the filter applies to the aggregate: a filter on the
    repaired values themselves would be pushed below the cleansing projection
    and evaluate every parsing rule a second time per row.
    """
    s = run.silver("crm_sales_details")
    sales, qty, price = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    bad = (
        sales.isNull()
        | qty.isNull()
        | price.isNull()
        | (sales <= 0)
        | (qty <= 0)
        | (price <= 0)
        | (sales != F.try_multiply(qty, price))
        | F.try_multiply(qty, price).isNull()
    )
    triples = s.groupBy("sls_quantity", "sls_sales", "sls_price").agg(F.max(bad).alias("__bad"))
    return triples.where(F.col("__bad")).drop("__bad")


def sales_measure_check(run: RunContext) -> DataFrame:
    """Distinct quantity, sales and price triples still inconsistent, missing or non-positive after repair."""
    return sort_report(
        _measure_violations(run),
        [F.col("sls_quantity").asc_nulls_first(), F.col("sls_sales").asc_nulls_first(), F.col("sls_price").asc_nulls_first()],
    )


SALES_MEASURE_CHECK_SQL = f"""
SELECT DISTINCT sls_quantity, sls_sales, sls_price FROM ({CLEAN_SALES_SQL}) s
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0 OR sls_sales <> sls_quantity * sls_price
ORDER BY sls_quantity NULLS FIRST, sls_sales NULLS FIRST, sls_price NULLS FIRST
"""


def nonpositive_price_check(run: RunContext) -> DataFrame:
    """Cleansed lines whose price is zero or negative after repair."""
    s = run.silver("crm_sales_details")
    return s.where(F.col("sls_price") <= 0).select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_sales", "sls_quantity", "sls_price"
    )


NONPOSITIVE_PRICE_CHECK_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_sales, sls_quantity, sls_price FROM ({CLEAN_SALES_SQL}) s
WHERE sls_price <= 0
"""


def birthdate_range_check(run: RunContext) -> DataFrame:
    """Distinct readable raw birthdates before 1924-01-01 or after the run's as-of date."""
    b = parse_iso_date(F.col("bdate")).alias("bdate")
    dates = run.raw["erp_cust_az12"].select(b).where(F.col("bdate").isNotNull())
    low = F.lit(OLDEST_PLAUSIBLE_BIRTHDATE).cast("date")
    high = F.lit(run.as_of.isoformat()).cast("date")
    return dates.where((F.col("bdate") < low) | (F.col("bdate") > high)).distinct()


BIRTHDATE_RANGE_CHECK_SQL = f"""
SELECT DISTINCT b AS bdate FROM (SELECT {q.iso_date('bdate')} AS b FROM erp_cust_az12) d
WHERE b < DATE '1924-01-01' OR b > DATE '__AS_OF__'
"""

# ---------------------------------------------------------------- previews


def column_domains(run: RunContext) -> DataFrame:
    """Distinct values of the standardised code columns with their row counts."""
    sources = [
        ("customer_gender", "crm_cust_info", "cst_gndr"),
        ("marital_status", "crm_cust_info", "cst_marital_status"),
        ("product_line", "crm_prd_info", "prd_line"),
        ("erp_gender", "erp_cust_az12", "gen"),
        ("country", "erp_loc_a101", "cntry"),
        ("category", "erp_px_cat_g1v2", "cat"),
    ]
    parts = [
        distinct_values(run.silver(t), F.col(c)).select(F.lit(d).alias("domain"), "value", "row_count")
        for d, t, c in sources
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


COLUMN_DOMAINS_SQL = f"""
WITH c AS ({CLEAN_CUSTOMERS_SQL}), p AS ({CLEAN_PRODUCTS_SQL}), d AS ({CLEAN_DEMOGRAPHICS_SQL}),
     l AS ({CLEAN_LOCATIONS_SQL}), k AS ({CLEAN_CATEGORIES_SQL})
SELECT 'customer_gender' AS domain, cst_gndr AS value, count(*) AS row_count FROM c GROUP BY cst_gndr
UNION ALL SELECT 'marital_status', cst_marital_status, count(*) FROM c GROUP BY cst_marital_status
UNION ALL SELECT 'product_line', prd_line, count(*) FROM p GROUP BY prd_line
UNION ALL SELECT 'erp_gender', gen, count(*) FROM d GROUP BY gen
UNION ALL SELECT 'country', cntry, count(*) FROM l GROUP BY cntry
UNION ALL SELECT 'category', cat, count(*) FROM k GROUP BY cat
"""


def gender_mapping_preview(run: RunContext) -> DataFrame:
    """Each distinct raw ERP gender beside the standard value it maps to."""
    raw = run.raw["erp_cust_az12"].select(F.col("gen").alias("raw_gen")).distinct()
    return raw.select("raw_gen", normalize_gender(F.col("raw_gen")).alias("gen"))


GENDER_MAPPING_PREVIEW_SQL = f"""
SELECT raw_gen,
       CASE upper(trim({q.strip_cr('raw_gen')}, ' ')) WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female'
            WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' ELSE 'UNKOWN' END AS gen
FROM (SELECT DISTINCT gen AS raw_gen FROM erp_cust_az12) g
"""


def measure_repair_preview(run: RunContext) -> DataFrame:
    """Distinct raw and repaired sales amount and price combinations."""
    fixed = clean_sales_with_raw(run.raw["crm_sales_details"])
    return fixed.select("raw_sales", "sls_sales", "raw_price", "sls_quantity", "sls_price").distinct()


def clean_sales_with_raw(raw: DataFrame) -> DataFrame:
    """Cleansed order lines that also carry the raw sales and price text."""
    from starforge.functions import derive_unit_price, repair_sales_amount

    s = parse_whole_number(F.col("sls_sales"))
    qty = parse_whole_number(F.col("sls_quantity"))
    p = parse_whole_number(F.col("sls_price"))
    typed = raw.select(
        F.col("sls_sales").alias("raw_sales"),
        F.col("sls_price").alias("raw_price"),
        s.alias("__s"),
        qty.alias("sls_quantity"),
        p.alias("__p"),
    )
    s, qty, p = F.col("__s"), F.col("sls_quantity"), F.col("__p")
    return typed.select(
        "raw_sales",
        "raw_price",
        "sls_quantity",
        repair_sales_amount(s, qty, p).alias("sls_sales"),
        derive_unit_price(s, qty, p).alias("sls_price"),
    )


MEASURE_REPAIR_PREVIEW_SQL = f"""
SELECT DISTINCT raw_sales,
       CASE WHEN s IS NULL OR s <= 0 OR s <> q * abs(p) THEN q * abs(p) ELSE s END AS sls_sales,
       raw_price,
       q AS sls_quantity,
       CASE WHEN p IS NULL OR p <= 0 THEN (CASE WHEN q <> 0 THEN s // q END) ELSE p END AS sls_price
FROM (
  SELECT sls_sales AS raw_sales, sls_price AS raw_price, {q.whole_number('sls_sales')} AS s,
         {q.whole_number('sls_quantity')} AS q, {q.whole_number('sls_price')} AS p
  FROM crm_sales_details
) m
"""


def gender_source_reconciliation(run: RunContext) -> DataFrame:
    """Distinct CRM and ERP gender pairs over customer matches, with the resolved gender, sorted."""
    from starforge.functions import resolve_by_precedence

    demo = run.silver("erp_cust_az12").select("cid", F.col("gen").alias("erp_gen")).distinct()
    cust = run.silver("crm_cust_info").select("cst_key", "cst_gndr")
    pairs = cust.join(demo, cust["cst_key"] == demo["cid"], "left").select("cst_gndr", "erp_gen").distinct()
    triples = pairs.select(
        "cst_gndr", "erp_gen", resolve_by_precedence(F.col("cst_gndr"), F.col("erp_gen")).alias("gender")
    )
    return sort_report(triples, [F.col("cst_gndr").asc_nulls_first(), F.col("erp_gen").asc_nulls_first()])


GENDER_SOURCE_RECONCILIATION_SQL = f"""
WITH c AS ({CLEAN_CUSTOMERS_SQL}), d AS ({CLEAN_DEMOGRAPHICS_SQL})
SELECT DISTINCT c.cst_gndr, d.gen AS erp_gen,
       CASE WHEN c.cst_gndr IS NOT NULL AND c.cst_gndr <> 'UNKNOWN' THEN c.cst_gndr
            ELSE coalesce(d.gen, 'UNKOWN') END AS gender
FROM c LEFT JOIN d ON c.cst_key = d.cid
ORDER BY cst_gndr NULLS FIRST, erp_gen NULLS FIRST
"""
