"""Approximate aggregates and samples of the ledger."""
