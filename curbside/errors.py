"""Non-retryable errors caused by invalid data or an invalid request."""


class CurbsideError(Exception):
    """Base class for errors raised intentionally by the library."""


class MissingMonthError(CurbsideError):
    """A fleet has no source data for the requested month."""


class MissingTableError(CurbsideError):
    """A job needs a table that has not been published."""


class SourceSchemaError(CurbsideError):
    """A trip file is missing required columns, or the zone lookup cannot be parsed correctly."""


class DataCheckError(CurbsideError):
    """One or more data checks found violations."""


class SizeLimitError(CurbsideError):
    """A collection that must fit in memory, such as a model's vocabulary, exceeds its size limit."""
