"""Exceptions for errors the caller can fix, as opposed to Spark or storage failures."""


class PagetideError(Exception):
    """Base class for errors caused by invalid job arguments or input."""


class InvalidDateError(PagetideError, ValueError):
    """A date argument is not a real date written as YYYY-MM-DD."""


class MissingInputError(PagetideError, FileNotFoundError):
    """Raised when a table, date partition or archive does not exist."""


class UnsafeLocationError(PagetideError):
    """Raised when writing to a directory would risk data loss."""
