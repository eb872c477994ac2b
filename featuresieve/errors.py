"""Custom exceptions raised by the library."""


class SelectionError(ValueError):
    """Raised when the input or settings cannot yield a valid result; the message gives the fix."""
