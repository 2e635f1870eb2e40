"""Sinks: keyed tables, the search index, the topic and the console."""

from ledgerline.sinks.tables import TableStore, create_output_tables
from ledgerline.sinks.upserts import sync_tables, transaction_changes

__all__ = [
    "TableStore",
    "create_output_tables",
    "sync_tables",
    "transaction_changes",
]
