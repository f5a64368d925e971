"""Readers and writers for Parquet tables, image directories, CSV files and stored tables."""
