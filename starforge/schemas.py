"""Declared schemas of the raw, silver and gold tables.

Raw extracts are all text and never inferred; silver types the columns the
cleansing rules parse; gold holds the star schema.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Raw extract columns, in file order.
RAW_COLUMNS: dict[str, list[str]] = {
    "crm_cust_info": [
        "cst_id",
        "cst_key",
        "cst_firstname",
        "cst_lastname",
        "cst_marital_status",
        "cst_gndr",
        "cst_create_date",
    ],
    "crm_prd_info": [
        "prd_id",
        "prd_key",
        "prd_nm",
        "prd_cost",
        "prd_line",
        "prd_start_dt",
        "prd_end_dt",
    ],
    "crm_sales_details": [
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        "sls_ord_dt",
        "sls_ship_dt",
        "sls_due_dt",
        "sls_sales",
        "sls_quantity",
        "sls_price",
    ],
    "erp_cust_az12": ["cid", "bdate", "gen"],
    "erp_loc_a101": ["cid", "cntry"],
    "erp_px_cat_g1v2": ["id", "cat", "subcat", "maintetance"],
}

RAW_TABLES = list(RAW_COLUMNS)


def raw_schema(table: str) -> StructType:
    """All-text, all-nullable schema of one raw extract."""
    return StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS[table]])


def _schema(spec: str) -> StructType:
    types = {"string": StringType(), "bigint": LongType(), "date": DateType(), "timestamp_ntz": TimestampNTZType()}
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


SILVER_SCHEMAS: dict[str, StructType] = {
    "crm_cust_info": _schema(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date, dwh_create_date timestamp_ntz"
    ),
    "crm_prd_info": _schema(
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost bigint, prd_line string, "
        "prd_start_dt date, prd_end_dt date, dwh_create_date timestamp_ntz"
    ),
    "crm_sales_details": _schema(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_ord_dt date, sls_ship_dt date, "
        "sls_due_dt date, sls_sales bigint, sls_quantity bigint, sls_price bigint, dwh_create_date timestamp_ntz"
    ),
    "erp_cust_az12": _schema("cid string, bdate date, gen string, dwh_create_date timestamp_ntz"),
    "erp_loc_a101": _schema("cid string, cntry string, dwh_create_date timestamp_ntz"),
    "erp_px_cat_g1v2": _schema(
        "id string, cat string, subcat string, maintetance string, dwh_create_date timestamp_ntz"
    ),
}

GOLD_SCHEMAS: dict[str, StructType] = {
    "dim_customers": _schema(
        "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
        "last_name string, country string, marital_status string, create_date date, birthdate date, gender string"
    ),
    "dim_products": _schema(
        "product_number bigint, product_id bigint, product_key string, product_name string, "
        "category_id string, category string, subcategory string, maintenance string, "
        "product_cost bigint, product_line string, start_date date"
    ),
    "fact_sales": _schema(
        "order_number string, product_number bigint, customer_key bigint, order_date date, "
        "shipping_date date, due_date date, sales_amount bigint, quantity bigint, price bigint"
    ),
}

GOLD_TABLES = list(GOLD_SCHEMAS)
