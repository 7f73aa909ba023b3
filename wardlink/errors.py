"""Errors that tell the operator of a job what to fix."""


class MissingInputError(Exception):
    """Raised when a required table, file, folder or column is missing."""


class ConfigurationError(Exception):
    """Raised when the session or job configuration is invalid."""
