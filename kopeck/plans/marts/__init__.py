"""Publishing the marts and reading them back."""
