"""Storage layer for tables, small files and intermediate results."""
