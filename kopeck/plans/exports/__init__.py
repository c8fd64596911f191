"""Jobs that ingest CSV exports."""
