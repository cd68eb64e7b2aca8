"""Storage layer for tables, exports and intermediate results."""
