"""CSV extracts as they arrive from the CRM and ERP systems.

Files are UTF-8 with a header line, comma separators and LF line ends; a field
holding a comma, quote, CR or LF is quoted. Values land exactly as sent,
surrounding spaces and a stray trailing CR included; an empty field lands as
NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.schemas import raw_schema
from starforge.sources.csv_records import read_records

_READ_OPTIONS = {
    "header": "true",
    # Compare each file's header with the declared column names.
    "enforceSchema": "false",
    # A line with too few or too many fields aborts the load.
    "mode": "FAILFAST",
    "multiLine": "true",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

_WRITE_OPTIONS = {
    "header": "true",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_csv_extract(spark: SparkSession, path: str, table: str, **options: str) -> DataFrame:
    """Read a CSV file or folder of CSV parts against ``table``'s declared all-text schema.

    Files that are larger than one task's share (``spark.sql.files.maxPartitionBytes``)
    are read by several tasks each, with the same rows as a whole.
    """
    settings, schema = {**_READ_OPTIONS, **options}, raw_schema(table)
    if not _has_large_files(spark, path):
        return spark.read.options(**settings).schema(schema).csv(path)
    records = read_records(spark, path, schema.names)
    # Headers have been checked and left out.
    parsing = {k: v for k, v in settings.items() if k not in ("header", "enforceSchema")}
    return records.select(F.from_csv("record", schema.simpleString()[len("struct<") : -1].replace(":", " "), parsing).alias("row")).select("row.*")


def _has_large_files(spark: SparkSession, path: str) -> bool:
    share = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return not spark.read.format("binaryFile").load(path).where(F.col("length") > share).select("length").isEmpty()


def write_csv_extract(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV parts with headers in the extract format ``read_csv_extract`` reads.

    By default an existing ``path`` is an error, so nothing already there is replaced.
    """
    df.write.mode(mode).options(**_WRITE_OPTIONS).csv(path)
