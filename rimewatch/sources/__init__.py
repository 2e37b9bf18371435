"""Readers and writers for Parquet tables, CSV files, raw uploads and tables stored in batches."""
