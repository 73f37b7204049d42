"""Generic DataFrame operators with no clinical logic.

All of them are designed for skewed input, where a single key may account for a third of the rows.
"""
