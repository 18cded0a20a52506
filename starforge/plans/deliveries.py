"""Sales deliveries appended to one lasting table of typed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.plans.context import RunContext
from starforge.plans.silver import typed_load

DELIVERED_SALES = "sales_deliveries"


def append_sales_delivery(run: RunContext, rows: DataFrame, load_id: str) -> bool:
    """Type one delivery's raw order lines and append them under its ``load_id``; returns whether it was new.

    A delivery is known by its id, never by its content. Sent again, also after
    a stop halfway, it adds nothing that is there already.
    """
    typed = typed_load(rows, "crm_sales_details", run.loaded_at).select(F.lit(load_id).alias("load_id"), "*")
    return run.warehouse.deliver("typed", DELIVERED_SALES, typed, load_id)


def delivered_sales(run: RunContext) -> DataFrame:
    """All delivered lines with their load ids."""
    return run.warehouse.read("typed", DELIVERED_SALES).drop("dwh_create_date")
