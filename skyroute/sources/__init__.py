"""Reading extracts and writing tables."""

from .tables import read_csv_extract, read_table
from .sinks import read_route_summary, write_csv, write_parquet

__all__ = ["read_csv_extract", "read_table", "read_route_summary", "write_csv", "write_parquet"]
