"""Exceptions raised to abort a job deliberately."""


class JobError(RuntimeError):
    """Base class for deliberate job failures."""


class AmbiguousKeyError(JobError):
    """A key would match multiple dimension rows, so the load was not published."""


class CopyMismatchError(JobError):
    """A table read back from its new format does not match the source, so the copy was not published."""


class NotATableError(JobError):
    """The directory contains files that are not part of a creditmill or Spark table, so the write was refused."""


class RowCountMismatchError(JobError):
    """Loan counts differ between layers, so gold was not published."""


class DataQualityError(JobError):
    """The table violates data quality rules that downstream jobs rely on."""
