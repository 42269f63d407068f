"""Readers for the trip source formats: ZIP archives, CSV and Parquet."""
