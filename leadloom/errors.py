"""Exceptions raised by this library."""


class InputError(ValueError):
    """Raised when an input table, sheet or setting cannot be processed safely."""
