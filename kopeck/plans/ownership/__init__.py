"""Accounts, their owners and their change history."""
