"""Inputs and outputs: declared schemas, table readers, the CSV extract, sinks."""

from profilesync.sources.schemas import SCHEMAS
from profilesync.sources.tables import SourceTables
from profilesync.sources.sinks import replace_table, append_table, read_table
from profilesync.sources.extract import read_extract_csv, write_profiles_csv, read_csv_as_text

__all__ = [
    "SCHEMAS", "SourceTables", "replace_table", "append_table", "read_table",
    "read_extract_csv", "write_profiles_csv", "read_csv_as_text",
]
