"""Exceptions raised to fail a job deliberately. Invalid arguments raise a plain ``ValueError``."""


class StudyError(Exception):
    """Base class for errors caused by the data rather than by the caller."""


class DataError(StudyError):
    """The input data violates its table's constraints."""


class LeakageError(StudyError):
    """A model would be exposed to data leakage."""


class ResultIdentityError(StudyError):
    """Stored results are missing, or belong to a different dataset or split."""


class StaleResultError(StudyError):
    """A published figure no longer matches the stored result."""
