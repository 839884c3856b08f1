"""Experiment tracking and the model registry, both stored as tables."""
