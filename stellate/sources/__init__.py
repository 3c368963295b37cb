"""Readers and writers: declared schemas for the raw exports and the shared output folder."""

from stellate.sources.tables import RAW_SCHEMAS, read_raw, read_tables
from stellate.sources.storage import output_dir, shared_root, write_table

__all__ = ["RAW_SCHEMAS", "read_raw", "read_tables", "output_dir", "shared_root", "write_table"]
