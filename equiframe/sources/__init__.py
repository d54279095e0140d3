"""Readers for the raw inputs and the published-table store."""

from equiframe.sources.raw import RawTables, read_raw, read_table

__all__ = ["RawTables", "read_raw", "read_table"]
