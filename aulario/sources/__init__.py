"""Readers and writers for delivered files, CSV exports and Parquet datasets."""
