"""Raw values that typing loses, and the rows that hold them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.plans import sql_fragments as q
from starforge.plans.context import RunContext
from starforge.plans.silver import TYPED_COMPACT_DATES, TYPED_ISO_DATES, TYPED_NUMBERS, typed_column
from starforge.schemas import RAW_COLUMNS

_TYPED = TYPED_NUMBERS | TYPED_ISO_DATES | TYPED_COMPACT_DATES
CHECKED_COLUMNS = {table: [c for c in columns if c in _TYPED] for table, columns in RAW_COLUMNS.items() if _TYPED & set(columns)}


def lost_values(columns: list[str]) -> Column:
    """The values of ``columns`` that are neither missing nor blank and yet don't convert, each with its column's name."""
    found = [
        F.when((F.trim(F.col(c)) != "") & typed_column(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c in columns
    ]
    return F.array_compact(F.array(*found))


def quarantine_unreadable_rows(run: RunContext) -> DataFrame:
    """Write the raw rows with lost values to a table per extract in ``quarantine``, and count each lost value.

    Each extract is read once: its rows are set aside together with what they
    lose (``lost_values``), and the report reads only those. The raw tables
    stay as they are.
    """
    from starforge.plans.refresh import run_concurrently

    def set_aside(table: str) -> DataFrame:
        rows = run.raw[table].withColumn("lost_values", lost_values(CHECKED_COLUMNS[table]))
        return run.warehouse.write("quarantine", table, rows.where(F.size("lost_values") > 0))

    written = run_concurrently({table: (lambda table=table: set_aside(table)) for table in CHECKED_COLUMNS})
    lost = [rows.select(F.lit(table).alias("table_name"), F.inline("lost_values")) for table, rows in written.items()]
    return reduce(DataFrame.unionByName, lost).groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def _typed_sql(column: str) -> str:
    if column in TYPED_NUMBERS:
        return q.whole_number(column)
    return q.iso_date(column) if column in TYPED_ISO_DATES else q.compact_date(column, True)


QUARANTINE_UNREADABLE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, count(*) AS row_count "
    f"FROM {table} WHERE trim({column}, ' ') <> '' AND ({_typed_sql(column)}) IS NULL GROUP BY {column}"
    for table, columns in CHECKED_COLUMNS.items()
    for column in columns
)
