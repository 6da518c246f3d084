"""Exceptions raised when invalid data fails a job."""


class DataError(Exception):
    """The input data is invalid and cannot be processed."""


class ChecksumError(DataError):
    """A dump's archives do not exactly match its checksum list."""


class MissingVotesError(DataError):
    """A band has a genre with no vote count. Missing counts never default to zero."""


class DuplicateKeyError(DataError):
    """A table that must be written in a total order has duplicate sort keys."""
