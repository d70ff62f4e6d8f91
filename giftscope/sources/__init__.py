"""Readers for the warehouse tables and writers for report outputs."""

from giftscope.sources.warehouse import query_tables, read_table, read_tables, table_path

__all__ = ["query_tables", "read_table", "read_tables", "table_path"]
