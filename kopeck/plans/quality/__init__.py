"""Data quality checks on the Parquet tables."""
