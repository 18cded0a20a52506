"""Profiles of the raw extracts: column statistics, exact and approximate distinct counts, repeated rows.

Every raw column is unpivoted to ``(table_name, column_name, value)`` and
counted per value first; all statistics follow from those counts. The
per-value counts combine map-side, so a value repeated on a third of all rows
(a NULL, say) is summed where it lies instead of moving row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starforge.operators.distinct import deal_rows
from starforge.plans.context import RunContext
from starforge.schemas import RAW_COLUMNS, RAW_TABLES


def raw_values(run: RunContext) -> DataFrame:
    """All raw values as ``(table_name, column_name, value)``, one row per cell."""
    parts = []
    for table in RAW_TABLES:
        df = run.raw[table]
        cells = df.unpivot([], RAW_COLUMNS[table], "column_name", "value")
        parts.append(cells.select(F.lit(table).alias("table_name"), "column_name", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_columns(run: RunContext) -> DataFrame:
    """The declared raw columns, one row each (a fixed, schema-sized list)."""
    rows = [(t, c) for t in RAW_TABLES for c in RAW_COLUMNS[t]]
    schema = StructType([StructField("table_name", StringType()), StructField("column_name", StringType())])
    return run.spark.createDataFrame(rows, schema)


def raw_column_profile(run: RunContext) -> DataFrame:
    """Per raw column: rows, NULLs, blanks, exact distinct values and value lengths in code points."""
    per_value = raw_values(run).groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    stats = per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.coalesce(F.sum(F.when(v.isNotNull() & (F.trim(v) == ""), F.col("n"))), F.lit(0)).alias("blank_count"),
        F.count(v).alias("distinct_values"),
        F.min(F.length(v)).alias("min_length"),
        F.max(F.length(v)).alias("max_length"),
    )
    out = raw_columns(run).join(stats, ["table_name", "column_name"], "left")
    return out.select(
        "table_name",
        "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "null_count", "blank_count", "distinct_values")],
        F.col("min_length").cast("int"),
        F.col("max_length").cast("int"),
    )


def _union_sql(template: str) -> str:
    return "\nUNION ALL\n".join(template.format(table=t, column=c) for t in RAW_TABLES for c in RAW_COLUMNS[t])


RAW_COLUMN_PROFILE_SQL = _union_sql(
    "SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, "
    "count(*) FILTER (WHERE {column} IS NULL) AS null_count, "
    "count(*) FILTER (WHERE {column} IS NOT NULL AND trim({column}, ' ') = '') AS blank_count, "
    "count(DISTINCT {column}) AS distinct_values, CAST(min(length({column})) AS INTEGER) AS min_length, "
    "CAST(max(length({column})) AS INTEGER) AS max_length FROM {table}"
)


def approx_column_cardinality(run: RunContext, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL values of every raw column (HyperLogLog++, relative standard deviation ``rsd``).

    The sketches merge map-side, so the cost per column is a fixed-size
    register array, however many values the column holds.
    """
    est = raw_values(run).groupBy("table_name", "column_name").agg(
        F.approx_count_distinct("value", rsd).alias("approx_distinct")
    )
    out = raw_columns(run).join(est, ["table_name", "column_name"], "left")
    return out.select(
        "table_name", "column_name", F.coalesce(F.col("approx_distinct"), F.lit(0)).cast("double").alias("approx_distinct")
    )


def duplicate_raw_rows(run: RunContext) -> DataFrame:
    """Per raw table: rows, different rows, repeated rows and rows that occur more than once.

    Rows are grouped on all columns (NULL equal to NULL). As most of them differ,
    they are dealt out before they are counted, so no task holds more than its
    share, however large the table is.
    """
    parts = []
    for table in RAW_TABLES:
        df = run.raw[table]
        groups = deal_rows(df, df.count(), *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            groups.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.count(F.when(F.col("n") > 1, True)).alias("repeated_groups"),
            ).select(F.lit(table).alias("table_name"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name",
        "row_count",
        "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
        "repeated_groups",
    )


DUPLICATE_RAW_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, count(*) AS distinct_rows, "
    f"CAST(coalesce(sum(n), 0) AS BIGINT) - count(*) AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_groups "
    f"FROM (SELECT {', '.join(RAW_COLUMNS[t])}, count(*) AS n FROM {t} GROUP BY ALL) g"
    for t in RAW_TABLES
)
