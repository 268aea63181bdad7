"""Readers and writers for source CSV files, Parquet tables and keyed tables."""
