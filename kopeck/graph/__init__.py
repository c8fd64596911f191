"""Algorithms on the payment graph, where accounts are nodes and payments are edges.

Iterative algorithms checkpoint their state to the shared directory. This truncates lineage, so losing an
executor recomputes at most the current iteration.
"""
