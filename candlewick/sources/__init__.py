"""Scans and sinks: landed tables, event tables, Avro files and the lot ledger table."""
