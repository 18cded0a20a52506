"""A description of the published star schema for the people who query it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.plans.context import RunContext
from starforge.plans.refresh import refresh_gold
from starforge.schemas import GOLD_SCHEMAS
from starforge.session import create_text

MEANINGS = {
    "dim_customers": {
        "customer_key": "Number that sales facts refer to; given anew with each refresh",
        "customer_id": "The customer's id in the CRM",
        "customer_number": "The customer's business number, shared by CRM and ERP",
        "first_name": "First name",
        "last_name": "Last name",
        "country": "Country of residence, from the ERP",
        "marital_status": "Single, Married or unknown",
        "create_date": "Day the customer's current record was made in the CRM",
        "birthdate": "Date of birth, from the ERP; never in the future",
        "gender": "Gender from the CRM or, where it has none, from the ERP",
    },
    "dim_products": {
        "product_number": "Number that sales facts refer to; given anew with each refresh",
        "product_id": "Id of the product's current version",
        "product_key": "The product's code, as on order lines",
        "product_name": "Name of the product",
        "category_id": "Id of the product's category",
        "category": "Category, such as bikes",
        "subcategory": "Part of the category",
        "maintenance": "Whether the product needs maintenance",
        "product_cost": "Cost in whole units of money; 0 where the source has none",
        "product_line": "Line that the product belongs to",
        "start_date": "Day the current version came into force",
    },
    "fact_sales": {
        "order_number": "The order that the line belongs to",
        "product_number": "The product sold, as in dim_products",
        "customer_key": "The customer who bought, as in dim_customers",
        "order_date": "Day of the order",
        "shipping_date": "Day the goods were sent",
        "due_date": "Day the goods were due",
        "sales_amount": "The line's amount in whole units of money, repaired where it didn't match",
        "quantity": "Units sold",
        "price": "Price of a unit, repaired where it was missing or negative",
    },
}


def gold_data_catalog(run: RunContext) -> DataFrame:
    """Refresh and publish the star schema, then describe each column as another session finds it.

    The rows are kept as ``gold.data_catalog``, and as a Markdown document in
    the warehouse's ``documents`` folder, named after the load time.
    """
    refresh_gold(run)
    reader = run.spark.newSession()
    rows = []
    for table, schema in GOLD_SCHEMAS.items():
        published = reader.table(table)
        # One row per table reaches the driver.
        counts = published.agg(F.count(F.lit(1)), *(F.count_if(F.col(c).isNull()) for c in schema.names)).first()
        types = dict(published.dtypes)
        rows += [(table, at, c, types[c], counts[0], counts[at], MEANINGS[table][c]) for at, c in enumerate(schema.names, 1)]
    columns = "table_name string, position int, column_name string, data_type string, row_count bigint, null_count bigint, description string"
    stamp = run.loaded_at.strftime("%Y%m%dT%H%M%S")
    create_text(run.spark, f"{run.warehouse.root}/documents/data-catalog-{stamp}.md", _document(rows))
    return run.warehouse.write("gold", "data_catalog", run.spark.createDataFrame(rows, columns))


def _document(rows: list[tuple]) -> str:
    lines = ["# Sales star schema"]
    for table, position, column, kind, total, missing, meaning in rows:
        if position == 1:
            lines += ["", f"## {table} ({total:,} rows)", "", "| Column | Type | Missing | Meaning |", "| --- | --- | --- | --- |"]
        lines.append(f"| {column} | {kind} | {missing:,} | {meaning} |")
    return "\n".join(lines) + "\n"
