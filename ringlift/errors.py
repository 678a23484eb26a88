"""Exceptions raised for invalid job input."""


class SizeLimitExceededError(ValueError):
    """Raised when data that must fit in a single process, such as a model vocabulary, exceeds its size limit."""


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""
