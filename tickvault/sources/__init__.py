"""Table readers (batch) and topic readers (stream), all with declared schemas."""

from tickvault.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
