"""Readers and writers for the raw exports and the stored layers."""

from marketlens.sources.raw import (
    RawTables,
    export_csv,
    load_dataset,
    read_raw_csv,
    read_raw_table,
    read_raw_tables,
    read_stored_table,
    refresh_table,
)

__all__ = [
    "RawTables",
    "export_csv",
    "load_dataset",
    "read_raw_csv",
    "read_raw_table",
    "read_raw_tables",
    "read_stored_table",
    "refresh_table",
]
