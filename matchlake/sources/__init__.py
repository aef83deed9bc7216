"""Readers for landed feed tables and writers for warehouse tables."""

from matchlake.sources.tables import read_table

__all__ = ["read_table"]
