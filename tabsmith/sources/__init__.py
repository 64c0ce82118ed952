"""Declared schemas and readers for the raw inputs."""

from tabsmith.sources.schemas import SCHEMAS
from tabsmith.sources.readers import (
    import_csv,
    read_csv,
    read_csv_nulls,
    read_declared,
    read_table,
    request_table,
    table_path,
)

__all__ = ["SCHEMAS", "import_csv", "read_csv", "read_csv_nulls", "read_declared", "read_table",
           "request_table", "table_path"]
