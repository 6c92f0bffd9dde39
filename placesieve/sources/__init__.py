"""Readers for all supported input formats: tables, JSON lines, zip archives and exported CSV files."""
