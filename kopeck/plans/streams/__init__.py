"""Backfills of the streaming jobs from stored tables."""
