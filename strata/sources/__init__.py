"""Readers and writers: raw feeds, layer tables, CSV and Parquet files."""
