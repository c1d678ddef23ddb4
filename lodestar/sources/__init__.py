"""Input tables: declared schemas and readers."""

from lodestar.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
