"""Readers for CSV files, CSV records stored in a table, and append-only load logs."""
