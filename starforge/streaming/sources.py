"""Streaming reads of raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.schemas import raw_schema


def exact_path_glob(path: str) -> str:
    """A glob that matches exactly ``path``: a landing folder or a single extract file both stream."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_extract_stream(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of one raw extract as they arrive, against its declared schema.

    Files are taken in arrival (modification time) order; ``max_files_per_trigger``
    bounds each micro-batch.
    """
    reader = spark.readStream.schema(raw_schema(table)).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(exact_path_glob(path))
