"""Spark jobs for day-ahead PM2.5 forecasting across multiple cities."""

__version__ = "0.1.0"
