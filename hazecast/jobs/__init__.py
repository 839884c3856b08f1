"""Batch jobs. Each takes paths, writes its output tables, logs a report and is safe to rerun after an interruption."""
