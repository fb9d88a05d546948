"""Reading workbook tables and writing results."""

from sweetledger.sources.csv_files import import_csv, read_csv_typed, write_csv
from sweetledger.sources.table_source import CatalogTables, FolderTables, TableSource, write_table
from sweetledger.sources.workbook import (
    POSITION,
    WORKBOOK_TABLES,
    Workbook,
    output_dir,
    scratch_dir,
)

__all__ = [
    "CatalogTables",
    "FolderTables",
    "POSITION",
    "TableSource",
    "WORKBOOK_TABLES",
    "Workbook",
    "import_csv",
    "output_dir",
    "read_csv_typed",
    "scratch_dir",
    "write_csv",
    "write_table",
]
