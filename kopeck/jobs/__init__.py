"""Batch jobs that read and write folders. Each is idempotent and can be rerun after a failure."""
