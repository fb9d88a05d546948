"""Errors raised by the library."""


class DataSourceError(Exception):
    """A workbook table could not be resolved or read."""


class MissingColumnError(ValueError):
    """A required column is absent from a table."""


class InvalidNumberError(ValueError):
    """A cell that must hold a number does not."""
