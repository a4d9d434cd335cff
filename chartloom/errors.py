"""Exceptions raised for invalid job input or configuration."""


class ChartloomError(Exception):
    """Base class for all errors raised by this library."""


class InputError(ChartloomError):
    """An input table is missing or its schema is incompatible with the job."""


class QueryError(ChartloomError):
    """A SQL query could not be parsed or resolved."""


class StorageError(ChartloomError):
    """No safe output or checkpoint location is available for a job."""
