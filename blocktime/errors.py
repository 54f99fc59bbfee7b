"""Exceptions raised by jobs."""


class JobSetupError(ValueError):
    """A parameter is missing or invalid, or a table does not exist. Raised before anything is written."""


class InvalidInputError(RuntimeError):
    """A job in strict mode encountered input that would otherwise have been quarantined."""
