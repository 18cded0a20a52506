"""Gold layer: the customer and product dimensions and the sales fact.

Dimensions get dense surrogate keys (see :mod:`starforge.operators.surrogate`);
the fact swaps natural keys for them with left joins, so no sales line is lost
when a dimension misses it. ERP rows are reduced to one row per customer number
before they meet the customers, so a number repeated in the ERP extracts can
never multiply customer rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import resolve_by_precedence
from starforge.operators.dedupe import latest_per_key
from starforge.operators.surrogate import assign_surrogate_key
from starforge.plans.silver import (
    CLEAN_CATEGORIES_SQL,
    CLEAN_CUSTOMERS_SQL,
    CLEAN_DEMOGRAPHICS_SQL,
    CLEAN_LOCATIONS_SQL,
    CLEAN_PRODUCTS_SQL,
    CLEAN_SALES_SQL,
)
from starforge.schemas import GOLD_SCHEMAS


def _conform(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in GOLD_SCHEMAS[table].fields])


def one_demographic_per_customer(demographics: DataFrame) -> DataFrame:
    """One ERP demographic row per customer number: a known birthdate first, then gender order."""
    slim = demographics.select("cid", "bdate", "gen").where(F.col("cid").isNotNull())
    return latest_per_key(slim, ["cid"], [F.col("bdate").desc_nulls_last(), F.col("gen").asc_nulls_last()])


def one_location_per_customer(locations: DataFrame) -> DataFrame:
    """One ERP location row per customer number, the first country in code-point order."""
    slim = locations.select("cid", "cntry").where(F.col("cid").isNotNull())
    return latest_per_key(slim, ["cid"], [F.col("cntry").asc_nulls_last()])


def integrate_customers(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Cleansed customers with ERP birthdate, gender and country, matched on ``cst_key = cid``.

    With ``columns``, only these are returned and only the sources they need are joined.
    """
    demo = one_demographic_per_customer(demographics).withColumnRenamed("cid", "__demo_cid")
    loc = one_location_per_customer(locations).withColumnRenamed("cid", "__loc_cid")
    attributes = {
        "customer_id": F.col("cst_id"),
        "customer_number": F.col("cst_key"),
        "first_name": F.col("cst_firstname"),
        "last_name": F.col("cst_lastname"),
        "country": F.col("cntry"),
        "marital_status": F.col("cst_marital_status"),
        "create_date": F.col("cst_create_date"),
        "birthdate": F.col("bdate"),
        "gender": resolve_by_precedence(F.col("cst_gndr"), F.col("gen")),
    }
    wanted = list(attributes if columns is None else columns)
    joined = customers
    if {"birthdate", "gender"} & set(wanted):
        joined = joined.join(demo, customers["cst_key"] == demo["__demo_cid"], "left")
    if "country" in wanted:
        joined = joined.join(loc, customers["cst_key"] == loc["__loc_cid"], "left")
    return joined.select(*[attributes[name].alias(name) for name in wanted])


def build_dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per cleansed customer, numbered 1..N by ascending customer id."""
    integrated = integrate_customers(customers, demographics, locations)
    keyed = assign_surrogate_key(integrated, [F.col("customer_id").asc_nulls_first()], "customer_key")
    return _conform(keyed, "dim_customers")


def current_versions(df: DataFrame, end: str) -> DataFrame:
    """The versions still open: no end date."""
    return df.where(F.col(end).isNull())


def current_products_with_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Open product versions with every matching category row; no match leaves NULL categories.

    The category list has a fixed size, so the planner broadcasts it.
    """
    cats = categories.select(
        F.col("id").alias("__cat_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintetance").alias("maintenance"),
    )
    current = current_versions(products, "prd_end_dt")
    return current.join(cats, current["cat_id"] == cats["__cat_id"], "left").select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_key"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        "category",
        "subcategory",
        "maintenance",
        F.col("prd_cost").alias("product_cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


# Start date (NULL first), then product key; the rest only fixes the order of ties.
def product_order() -> list:
    return [
        F.col("start_date").asc_nulls_first(),
        F.col("product_key").asc_nulls_first(),
        *[
            F.col(c).asc_nulls_first()
            for c in (
                "product_id",
                "category_id",
                "category",
                "subcategory",
                "maintenance",
                "product_name",
                "product_cost",
                "product_line",
            )
        ],
    ]


def build_dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with category attributes, numbered 1..N by start date and key."""
    keyed = assign_surrogate_key(
        current_products_with_categories(products, categories), product_order(), "product_number"
    )
    return _conform(keyed, "dim_products")


def link_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Order lines with the columns of ``products`` and ``customers``, NULL where a line has no match.

    Every current product row with the line's product key matches, so a key
    filed under two categories gives two rows. The current version is used
    whatever the order date. Adaptive execution splits the partitions of a hot
    product key on the sales side.
    """
    return sales.join(products, sales["sls_prd_key"] == products["product_key"], "left").join(
        customers, sales["sls_cust_id"] == customers["customer_id"], "left"
    )


def fact_rows(linked: DataFrame) -> DataFrame:
    """Linked order lines in the columns of the sales fact."""
    return _conform(
        linked.select(
            F.col("sls_ord_num").alias("order_number"),
            "product_number",
            "customer_key",
            F.col("sls_ord_dt").alias("order_date"),
            F.col("sls_ship_dt").alias("shipping_date"),
            F.col("sls_due_dt").alias("due_date"),
            F.col("sls_sales").alias("sales_amount"),
            F.col("sls_quantity").alias("quantity"),
            F.col("sls_price").alias("price"),
        ),
        "fact_sales",
    )


def build_fact_sales(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Order lines with product and customer surrogate keys (see :func:`link_sales`); unmatched lines keep NULL keys."""
    products = dim_products.select("product_key", "product_number")
    return fact_rows(link_sales(sales, products, dim_customers.select("customer_id", "customer_key")))


# ---------------------------------------------------------------- DuckDB statements of the same results

GOLD_CTES = f"""
WITH silver_customers AS ({CLEAN_CUSTOMERS_SQL}),
silver_products AS ({CLEAN_PRODUCTS_SQL}),
silver_sales AS ({CLEAN_SALES_SQL}),
silver_demographics AS ({CLEAN_DEMOGRAPHICS_SQL}),
silver_locations AS ({CLEAN_LOCATIONS_SQL}),
silver_categories AS ({CLEAN_CATEGORIES_SQL}),
demo1 AS (
  SELECT cid, bdate, gen FROM (
    SELECT *, row_number() OVER (PARTITION BY cid ORDER BY bdate DESC NULLS LAST, gen ASC NULLS LAST) AS rn
    FROM silver_demographics WHERE cid IS NOT NULL) d
  WHERE rn = 1),
loc1 AS (
  SELECT cid, cntry FROM (
    SELECT *, row_number() OVER (PARTITION BY cid ORDER BY cntry ASC NULLS LAST) AS rn
    FROM silver_locations WHERE cid IS NOT NULL) l
  WHERE rn = 1),
dim_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY c.cst_id ASC NULLS FIRST) AS BIGINT) AS customer_key,
         c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
         c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
         c.cst_create_date AS create_date, d.bdate AS birthdate,
         CASE WHEN c.cst_gndr IS NOT NULL AND c.cst_gndr <> 'UNKNOWN' THEN c.cst_gndr
              ELSE coalesce(d.gen, 'UNKOWN') END AS gender
  FROM silver_customers c LEFT JOIN demo1 d ON c.cst_key = d.cid LEFT JOIN loc1 l ON c.cst_key = l.cid),
product_rows AS (
  SELECT p.prd_id AS product_id, p.prd_key AS product_key, p.prd_nm AS product_name, p.cat_id AS category_id,
         c.cat AS category, c.subcat AS subcategory, c.maintetance AS maintenance, p.prd_cost AS product_cost,
         p.prd_line AS product_line, p.prd_start_dt AS start_date
  FROM silver_products p LEFT JOIN silver_categories c ON p.cat_id = c.id
  WHERE p.prd_end_dt IS NULL),
dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY start_date ASC NULLS FIRST, product_key ASC NULLS FIRST,
           product_id ASC NULLS FIRST, category_id ASC NULLS FIRST, category ASC NULLS FIRST,
           subcategory ASC NULLS FIRST, maintenance ASC NULLS FIRST, product_name ASC NULLS FIRST,
           product_cost ASC NULLS FIRST, product_line ASC NULLS FIRST) AS BIGINT) AS product_number,
         product_id, product_key, product_name, category_id, category, subcategory, maintenance,
         product_cost, product_line, start_date
  FROM product_rows),
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_number, c.customer_key, s.sls_ord_dt AS order_date,
         s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
         s.sls_quantity AS quantity, s.sls_price AS price
  FROM silver_sales s LEFT JOIN dim_products p ON s.sls_prd_key = p.product_key
       LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id)
"""

BUILD_DIM_CUSTOMERS_SQL = GOLD_CTES + "SELECT * FROM dim_customers"
BUILD_DIM_PRODUCTS_SQL = GOLD_CTES + "SELECT * FROM dim_products"
BUILD_FACT_SALES_SQL = GOLD_CTES + "SELECT * FROM fact_sales"
