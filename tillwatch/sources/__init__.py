"""Readers and writers for CSV exports, Parquet tables and JSON reports, all with explicit schemas."""
