"""Streaming upsert of the newest customer record per id."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.operators.table_ops import add_load_timestamp
from starforge.plans.silver import parse_customers
from starforge.schemas import SILVER_SCHEMAS
from starforge.sources.warehouse import Warehouse
from starforge.streaming.sources import read_extract_stream

CUSTOMER_COLUMNS = [
    "cst_id",
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
    "cst_create_date",
]


def newest_per_customer(held: DataFrame, arrived: DataFrame) -> DataFrame:
    """The newest row per ``cst_id`` of both tables; a dated row beats an undated one, and a tie keeps the held row.

    ``max`` over a struct that leads with the date combines rows before they
    are shuffled, so an id with very many rows is no burden. Columns that only
    one of the tables has are kept and are NULL in the other's rows.
    """
    rows = held.withColumn("__held", F.lit(True)).unionByName(
        arrived.withColumn("__held", F.lit(False)), allowMissingColumns=True
    )
    names = [c for c in rows.columns if c not in ("cst_id", "__held")]
    dated = F.col("cst_create_date").isNotNull().alias("__dated")
    rank = [dated, F.col("cst_create_date").alias("__date"), F.col("__held")]
    best = rows.groupBy("cst_id").agg(F.max(F.struct(*rank, *names)).alias("best"))
    return best.select("cst_id", *[F.col(f"best.{c}").alias(c) for c in names])


def ensure_customer_table(warehouse: Warehouse) -> None:
    """Create the silver customer table, empty, where there is none."""
    if not warehouse.exists("silver", "crm_cust_info"):
        warehouse.recreate_table("silver", "crm_cust_info", SILVER_SCHEMAS["crm_cust_info"])


def latest_customers_stream(
    spark: SparkSession,
    source_path: str,
    warehouse: Warehouse,
    checkpoint_path: str,
    loaded_at: dt.datetime | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the silver customer table holding the newest record per id as raw customer rows arrive.

    Rows are decoded by the silver rules; rows without a readable id are
    dropped. A later row replaces the held one only when it is newer (or the
    held one has no date).

    Each micro-batch writes a new version of the table and then switches to it,
    so a stop at any point leaves a whole table, and a batch that is run again
    changes nothing. As a batch costs a copy of the table, let batches be large.
    One writer at a time may keep the table.
    """
    arriving = parse_customers(read_extract_stream(spark, source_path, "crm_cust_info", max_files_per_trigger))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        held = warehouse.read("silver", "crm_cust_info")
        arrived = add_load_timestamp(batch.select(*CUSTOMER_COLUMNS), loaded_at)
        warehouse.write("silver", "crm_cust_info", newest_per_customer(held, arrived))

    writer = arriving.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(upsert)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
