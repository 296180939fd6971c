"""Readers and writers: stored Parquet tables, raw export lines, delimited files."""
