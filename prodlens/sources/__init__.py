"""Readers and sinks: explicit schemas, Parquet/CSV/JDBC sources, marts refreshed by partition."""

from prodlens.sources.tables import SCHEMAS, read_table, table_path
from prodlens.sources.files import (
    export_csv,
    read_csv,
    read_jdbc,
    run_folder,
    run_sql,
)
from prodlens.sources.marts import read_mart, replace_partitions

__all__ = [
    "SCHEMAS",
    "read_table",
    "table_path",
    "export_csv",
    "read_csv",
    "read_jdbc",
    "run_folder",
    "run_sql",
    "read_mart",
    "replace_partitions",
]
