"""Table sources and sinks: declared-schema scans and versioned writes."""

from tillbook.sources.schemas import SCHEMAS
from tillbook.sources.tables import (
    current_version,
    new_run_folder,
    read_current,
    read_table,
    read_tables,
    table_path,
    work_root,
    write_version,
)

__all__ = [
    "SCHEMAS",
    "current_version",
    "new_run_folder",
    "read_current",
    "read_table",
    "read_tables",
    "table_path",
    "work_root",
    "write_version",
]
