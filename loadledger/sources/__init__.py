"""Reading and writing statement logs and the other accounting tables."""

from loadledger.sources.tables import (
    read_lifecycle,
    read_log,
    read_lookups,
    read_reads,
    read_scrapes,
    table_path,
    write_log,
)

__all__ = [
    "read_lifecycle",
    "read_log",
    "read_lookups",
    "read_reads",
    "read_scrapes",
    "table_path",
    "write_log",
]
