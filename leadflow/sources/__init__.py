"""Scans of the input tables and files, and the versioned table store."""

from leadflow.sources.tables import read_table
from leadflow.sources.store import TableStore

__all__ = ["read_table", "TableStore"]
