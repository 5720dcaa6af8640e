"""Sources and sinks: declared raw schemas, table scans, versioned table writes."""

from shelfwise.sources.raw import RetailTables, collapse_replays, table_path, table_scan
from shelfwise.sources.schemas import RAW_SCHEMAS, RAW_TABLES, REPLAYED_TABLES, key_column

__all__ = [
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "REPLAYED_TABLES",
    "RetailTables",
    "collapse_replays",
    "key_column",
    "table_path",
    "table_scan",
]
