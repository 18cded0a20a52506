"""Raw extracts stored as Parquet, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starforge.schemas import RAW_TABLES, raw_schema


def read_raw_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One raw extract read against its declared all-text schema (never inferred)."""
    return spark.read.schema(raw_schema(table)).parquet(os.path.join(source_dir, f"{table}.parquet"))


def read_raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All six raw extracts of ``source_dir`` keyed by table name."""
    return {t: read_raw_table(spark, source_dir, t) for t in RAW_TABLES}
