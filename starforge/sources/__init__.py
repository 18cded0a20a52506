"""Reading extracts and writing warehouse tables."""

from starforge.sources.csv_extracts import read_csv_extract, write_csv_extract
from starforge.sources.raw import read_raw_table, read_raw_tables
from starforge.sources.warehouse import Warehouse

__all__ = ["Warehouse", "read_csv_extract", "read_raw_table", "read_raw_tables", "write_csv_extract"]
