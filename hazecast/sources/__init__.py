"""Readers and parsers for the input tables and feed formats."""
