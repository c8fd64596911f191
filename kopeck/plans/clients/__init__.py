"""Client-level reports."""
