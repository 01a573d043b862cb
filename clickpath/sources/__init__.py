"""Readers for the clickstream tables: Parquet paths, catalog names and JDBC."""

from clickpath.sources.tables import (
    read_products,
    read_raw_actions,
    read_tasks,
    read_users,
    register_tables,
    scan_actions_by_date,
    scan_catalog_table,
    scan_users,
    table_path,
)

__all__ = [
    "read_products",
    "read_raw_actions",
    "read_tasks",
    "read_users",
    "register_tables",
    "scan_actions_by_date",
    "scan_catalog_table",
    "scan_users",
    "table_path",
]
