"""Cleaning amounts and rates, and converting operations to roubles."""
