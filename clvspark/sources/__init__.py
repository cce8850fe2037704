"""Readers and writers for the sales sheets, parameter tables and outputs."""
from clvspark.sources.sheets import (
    EXPORT_HEADERS,
    LINE_SCHEMA,
    SHEET_TABLES,
    load_union,
    read_lines,
    read_sheet,
    table_path,
)
from clvspark.sources.params import read_bgnbd_params, read_gamma_gamma_params
from clvspark.sources.tables import read_back, write_table

__all__ = [
    "EXPORT_HEADERS",
    "LINE_SCHEMA",
    "SHEET_TABLES",
    "load_union",
    "read_back",
    "read_bgnbd_params",
    "read_gamma_gamma_params",
    "read_lines",
    "read_sheet",
    "table_path",
    "write_table",
]
