"""Table sources and sinks."""

from ledgerline.sources.sinks import append_rows, write_table, write_typed
from ledgerline.sources.tables import read_table, read_typed, register_in_namespace

__all__ = ["append_rows", "read_table", "read_typed", "register_in_namespace",
           "write_table", "write_typed"]
