"""Account activity and payment patterns over time."""
