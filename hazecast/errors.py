"""Exceptions for errors that callers can handle."""


class HazecastError(Exception):
    """Base class for errors raised by this library."""


class MissingInputError(HazecastError):
    """A required table, directory or column does not exist."""


class EmptyStageError(HazecastError):
    """A stage produced no rows, so downstream stages cannot run."""


class ModelNotFoundError(HazecastError):
    """No registered model version has the requested alias."""


class ConcurrentWriteError(HazecastError):
    """Another writer committed the same file or table version first."""


class ConfigurationError(HazecastError):
    """A setting is missing or invalid."""
