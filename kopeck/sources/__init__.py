"""Readers and writers: Parquet tables, semicolon-delimited CSV exports and the published marts."""
