"""Month parsing for course pages, UTC timestamps and date ranges for daily jobs."""

from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from courselake.functions.text import empty_as_null

# Matches the "Last updated" notice on a course page.
_LAST_UPDATED_PATTERN = r"Last updated ([0-9]{1,2}/[0-9]{4})"
_VALID_MONTH_PATTERN = r"\A(?:0?[1-9]|1[0-2])/(?!0000)[0-9]{4}\z"


def extract_month_year(text: Column | str) -> Column:
    """Extract ``M/yyyy`` from an update notice, or null if absent. The month is not validated."""
    return empty_as_null(F.regexp_extract(text, _LAST_UPDATED_PATTERN, 1))


def pad_month(month: Column | str) -> Column:
    """Zero-pad the month, so ``3/2023`` becomes ``03/2023``."""
    return F.lpad(month, len("MM/yyyy"), "0")


def parse_month(month: Column) -> Column:
    """Parse ``M/yyyy`` or ``MM/yyyy`` as the first day of the month, or null if invalid."""
    year_num = F.substring_index(month, "/", -1).try_cast("int")
    month_num = F.substring_index(month, "/", 1).try_cast("int")
    return F.when(
        month.rlike(_VALID_MONTH_PATTERN), F.make_date(year_num, month_num, F.lit(1))
    )


def utc_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a UTC ``timestamp_ntz`` literal. Naive values are treated as UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def utc_from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC ``timestamp_ntz``, regardless of session time zone."""
    return F.timestamp_add("MICROSECOND", micros, utc_literal(datetime(1970, 1, 1)))


def utc_now() -> Column:
    """Return the query's current timestamp as a UTC ``timestamp_ntz``."""
    return utc_from_micros(F.unix_micros(F.current_timestamp()))


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``. ``None`` leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def only(cls, day: date) -> "DayRange":
        """Create a range covering a single day."""
        return cls(day, day)

    def covers(self, column: str) -> Column:
        """Build a range predicate on a date column, allowing partition pruning where possible."""
        condition = F.lit(True)
        if self.first:
            condition &= F.col(column) >= self.first
        if self.last:
            condition &= F.col(column) <= self.last
        return condition


ALL_DAYS = DayRange()
