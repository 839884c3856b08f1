"""Accuracy and latency monitoring for served forecasts."""
