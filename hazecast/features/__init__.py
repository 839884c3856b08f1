"""Feature engineering for hourly history and point-in-time lookups."""
