"""Serving forecast requests with registered models."""
