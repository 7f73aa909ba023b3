"""Readers and writers for Parquet tables, CSV source files, report directories and persisted tables."""
