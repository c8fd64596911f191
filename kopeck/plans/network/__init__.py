"""The network of payments between accounts."""
