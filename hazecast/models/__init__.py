"""Forecasting models and their chronological evaluation."""
