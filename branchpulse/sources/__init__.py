"""Readers and writers: Parquet tables, CSV landing folders and versioned table folders."""
