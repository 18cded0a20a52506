"""Streaming jobs over arriving order lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.functions import parse_unsigned_id
from starforge.operators.orphans import find_orphans
from starforge.plans.silver import clean_sales
from starforge.sources.warehouse import Warehouse
from starforge.streaming.sources import read_extract_stream

MONTHLY_SALES = "monthly_sales"
# Names the folder of each micro-batch of flagged rows.
BATCH = "batch"


def _start(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def land_sales_stream(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Cleanse arriving raw sales rows and append them to a silver sales table.

    Cleansing is a per-row projection, so no state is kept; the file sink's
    commit log makes each micro-batch land exactly once across restarts, and
    late rows are appended like any other.
    """
    raw = read_extract_stream(spark, source_path, "crm_sales_details", max_files_per_trigger)
    cleansed = clean_sales(raw, None)
    writer = (
        cleansed.writeStream.format("parquet")
        .option("path", target_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    return _start(writer, trigger)


def monthly_sales_stream(
    spark: SparkSession,
    source_path: str,
    warehouse: Warehouse,
    checkpoint_path: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep revenue, units and lines per order month current as sales rows arrive.

    The totals live in the checkpointed state store, one entry per calendar
    month, and there is no watermark: a row arriving long after its month
    still counts there. Each micro-batch writes the gold table ``monthly_sales``
    anew from the state and then switches to it, so readers always find a whole
    table, and a replayed batch writes the same one again.
    """
    raw = read_extract_stream(spark, source_path, "crm_sales_details", max_files_per_trigger)
    lines = clean_sales(raw, None).where(F.col("sls_ord_dt").isNotNull())
    totals = lines.groupBy(F.trunc("sls_ord_dt", "month").alias("order_month")).agg(
        F.sum("sls_sales").alias("total_sales"),
        F.sum("sls_quantity").alias("total_quantity"),
        F.count(F.lit(1)).alias("lines"),
    )

    def write_months(batch: DataFrame, batch_id: int) -> None:
        warehouse.write("gold", MONTHLY_SALES, batch)

    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_months)
    )
    return _start(writer, trigger)


def orphan_sales_stream(
    spark: SparkSession,
    source_path: str,
    customers: Callable[[], DataFrame],
    target_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep arriving raw sales rows whose readable customer id is no cleansed customer.

    ``customers`` reads the silver customer table. It is called for every
    micro-batch, so each row is checked against the table as it stands. A batch
    has a folder of its own under ``target_path``, so one that is run again
    after a stop replaces its rows instead of adding them twice.
    """
    raw = read_extract_stream(spark, source_path, "crm_sales_details", max_files_per_trigger)

    def write_orphans(batch: DataFrame, batch_id: int) -> None:
        orphans = find_orphans(batch, parse_unsigned_id(F.col("sls_cust_id")), customers(), F.col("cst_id"))
        orphans.write.mode("overwrite").parquet(f"{target_path}/{BATCH}={batch_id}")

    return _start(raw.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write_orphans), trigger)
