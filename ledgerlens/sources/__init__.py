"""Table schemas, validated scans and the ingest jobs that write the normalized tables."""

from ledgerlens.sources.schemas import (
    FEED_SCHEMA,
    LEDGER_SCHEMA,
    NODES_SCHEMA,
    REGIONS_SCHEMA,
    SchemaMismatch,
)
from ledgerlens.sources.tables import (
    read_table,
    scan_feed,
    scan_nodes,
    scan_regions,
    scan_transactions,
    shared_dir,
    table_path,
    write_table,
)

__all__ = [
    "FEED_SCHEMA",
    "LEDGER_SCHEMA",
    "NODES_SCHEMA",
    "REGIONS_SCHEMA",
    "SchemaMismatch",
    "read_table",
    "scan_feed",
    "scan_nodes",
    "scan_regions",
    "scan_transactions",
    "shared_dir",
    "table_path",
    "write_table",
]
