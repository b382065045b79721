"""Readers and writers: Parquet tables, CSV, dated snapshots, catalog tables, JDBC."""

from quarry.sources.catalog import (
    cast_to, create_table, create_temp_table, create_view, drop_table, insert_select,
    insert_values, named_subquery,
)
from quarry.sources.files import read_csv, read_snapshot, write_csv, write_rejects, write_snapshot
from quarry.sources.jdbc import replace_jdbc_table
from quarry.sources.tables import scan_table, stream_location, stream_table, table_location

__all__ = [
    "cast_to", "create_table", "create_temp_table", "create_view", "drop_table",
    "insert_select", "insert_values", "named_subquery", "read_csv", "read_snapshot",
    "replace_jdbc_table", "scan_table", "stream_location", "stream_table",
    "table_location", "write_csv", "write_rejects", "write_snapshot",
]
