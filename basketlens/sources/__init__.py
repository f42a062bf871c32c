"""Readers and writers: Parquet tables, CSV exports, the raw line feed and saved results."""
