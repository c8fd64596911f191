"""Column expressions for money, payment-purpose masks and text, plus general utilities."""
