"""Readers and writers of the warehouse's tables."""

from salesmart.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
