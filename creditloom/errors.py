"""Exceptions that let a job fail fast on invalid input."""

from pyspark.sql import DataFrame


class InputError(Exception):
    """Base class for errors caused by missing or invalid job input."""


class MissingInputError(InputError, FileNotFoundError):
    """A table or model bundle that a job needs does not exist, or was never completely written."""


class MissingColumnError(InputError, ValueError):
    """A table is missing a required column."""


class InvalidSettingError(InputError, ValueError):
    """A job parameter is outside the range allowed by the lending policy or the algorithm."""


class TooFewLoansError(InputError, ValueError):
    """The loan book yields no training loans, no validation loans or no features for a model."""


def require_columns(df: DataFrame, *columns: str) -> None:
    """Raise MissingColumnError unless ``df`` has all ``columns``."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise MissingColumnError(f"the input has no column {', '.join(missing)}")
