"""Hourly history: source merging, upserts, cleaning and data quality reports."""
