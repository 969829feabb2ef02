"""Readers and writers: Parquet tables, listing CSV files and JSON request bodies."""
