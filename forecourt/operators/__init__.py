"""Generic DataFrame operators with no dealer-specific logic.

All operators are designed for skewed data, where a single key may account for a large share of the rows.
"""
