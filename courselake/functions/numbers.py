"""Numeric parsing for dirty text, and arithmetic that never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    NumericType,
)

_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"


def lenient_cast(text: Column, dtype: DataType) -> Column:
    """Cast text to ``dtype``, returning null for invalid values.

    Numbers consist of ASCII digits with an optional sign, fractional part and surrounding spaces.
    Integers are truncated and must fit the target type: `` 12 `` and ``12.7`` yield 12, while
    ``1,234`` and ``1e3`` yield null.
    """
    if not isinstance(dtype, NumericType):
        return text.try_cast(dtype)
    digits = F.trim(text)
    if isinstance(dtype, IntegralType):
        digits = F.substring_index(digits, ".", 1)
    return F.when(text.rlike(_NUMBER_PATTERN), digits.try_cast(dtype))


def parse_int(column: str) -> Column:
    """Parse a string column as a 32-bit integer using :func:`lenient_cast`."""
    return lenient_cast(F.col(column), IntegerType())


def parse_double(column: str) -> Column:
    """Parse a string column as a double using :func:`lenient_cast`."""
    return lenient_cast(F.col(column), DoubleType())


def extract_first_int(text: Column | str) -> Column:
    """Extract the first run of ASCII digits as a 32-bit integer; null if absent or on overflow."""
    return F.regexp_substr(text, F.lit("[0-9]+")).try_cast("int")


def difference(new: str, old: str) -> Column:
    """Compute ``new - old`` for two integer columns, using 64 bits to avoid overflow."""
    return F.col(new).cast("long") - F.col(old)


def percent(part: Column | str, total: Column | str, scale: int = 2) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded HALF_UP; null if ``total`` is 0."""
    return F.round(F.try_divide(part, total) * 100, scale)
