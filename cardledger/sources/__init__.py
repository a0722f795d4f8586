"""Sources and sinks: stored-table readers, versions of a table and the CSV export."""

from cardledger.sources.cards import (
    MissingColumnError,
    conform_stored,
    read_table,
    require_columns,
    scan_cards,
    stored_cards,
)
from cardledger.sources.csv_export import export_csv
from cardledger.sources.versions import VersionedTable

__all__ = [
    "MissingColumnError",
    "VersionedTable",
    "conform_stored",
    "export_csv",
    "read_table",
    "require_columns",
    "scan_cards",
    "stored_cards",
]
