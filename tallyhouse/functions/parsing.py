"""Strict string parsers. Each returns null where Spark's own cast would be lenient or fail."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import as_column

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = (
    r"\A(?:NaN|[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\z"
)
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def parse_integer(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer that fits in ``data_type``."""
    return _cast_if_matches(text, _INTEGER_PATTERN, data_type)


def parse_number(text: Column | str) -> Column:
    """Parse a decimal number with an optional exponent, or ``NaN``, as a double."""
    return _cast_if_matches(text, _NUMBER_PATTERN, "double")


def parse_date(text: Column | str) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")
