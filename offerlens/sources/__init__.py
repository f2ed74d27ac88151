"""Readers and writers: landed responses, daily CSV files and stored Parquet tables."""
