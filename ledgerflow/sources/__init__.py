"""Readers for the export tables and the lookup seeds."""

from ledgerflow.sources.tables import ExportTables, read_export_tables
from ledgerflow.sources.seeds import load_seed_csv

__all__ = ["ExportTables", "load_seed_csv", "read_export_tables"]
