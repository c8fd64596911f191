"""DataFrame transformations. Sums are kept as exact decimals until the final output."""
