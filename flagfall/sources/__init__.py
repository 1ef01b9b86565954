"""Readers and writers for trips and zones as Parquet, CSV and raw text lines."""
