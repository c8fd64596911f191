"""Individual daily account metrics and their variants."""
