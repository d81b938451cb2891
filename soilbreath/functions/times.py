"""Parsing and arithmetic for timezone-naive timestamps (TIMESTAMP_NTZ).

Analyser clocks do not observe daylight saving time. Spark's `to_timestamp`, `timestamp_diff`,
`date_trunc` and `date_format` all convert through the session time zone and would shift
timestamps that fall in a DST gap, so they are avoided here.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from soilbreath.functions.numbers import quotient

_YEAR_ONE = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_MINUTE = "INTERVAL '1' MINUTE"
_MICROSECOND = "INTERVAL '0.000001' SECOND"

_PARTS = {
    "year": r"(?!0000)\d{4}",
    "month": r"(?:1[0-2]|0?[1-9])",
    "day": r"\d\d?",
    "hour": r"\d\d?",
    "hour12": r"(?:1[0-2]|0?[1-9])",
    "minute": r"[0-5]\d",
    "second": r"[0-5]\d",
    "half": r"[AaPp][Mm]",
}


class TimeFormat(NamedTuple):
    """A timestamp format used by analysers."""

    number: int
    layout: str

    def parse(self, column: str) -> Column:
        """Parse a string column, returning null unless it fully matches and is a valid date.

        The string is rearranged into ISO order and cast, which validates the date. A cheap check
        on the first delimiter skips the much slower regex for most strings in other formats.
        """
        text = f"`{column}`"
        if self.layout.startswith("{year}"):
            delimiter = self.layout[len("{year}")]
            precheck = f"instr({text}, '{delimiter}') = 5"
            iso = f"replace({text}, '{delimiter}', '-')"
        else:
            first = f"substring_index({text}, '/', 1)"
            second = f"substring_index(substring_index({text}, '/', 2), '/', -1)"
            day, month = (
                (first, second) if self.layout.startswith("{day}") else (second, first)
            )
            rest = f"substring_index(substring_index({text}, ' ', 2), '/', -1)"
            precheck = f"instr({text}, '/') IN (2, 3)"
            iso = (
                f"concat(left({rest}, 4), '-', {month}, '-', {day}, substr({rest}, 5))"
            )

        timestamp = f"try_cast({iso} AS TIMESTAMP_NTZ)"
        if "{half}" in self.layout:
            precheck += f" AND right({text}, 1) IN ('M', 'm')"
            half_days = f"int(substr({text}, -2, 1) IN ('P', 'p')) - int(contains({text}, ' 12:'))"
            timestamp += f" + INTERVAL '12' HOUR * ({half_days})"
        pattern = rf"^{self.layout.format(**_PARTS)}\z"
        return F.expr(
            f"CASE WHEN {precheck} AND {text} RLIKE r'{pattern}' THEN {timestamp} END"
        )


# The supported formats, in order of preference.
TIME_FORMATS = (
    TimeFormat(1, "{day}/{month}/{year} {hour}:{minute}"),
    TimeFormat(2, "{month}/{day}/{year} {hour}:{minute}"),
    TimeFormat(3, "{year}-{month}-{day} {hour}:{minute}:{second}"),
    TimeFormat(4, "{year}/{month}/{day} {hour}:{minute}:{second}"),
    TimeFormat(5, "{month}/{day}/{year} {hour12}:{minute}:{second} {half}"),
)
FORMAT_NUMBERS = tuple(time_format.number for time_format in TIME_FORMATS)


def parse_time(column: str, format_no: Column) -> Column:
    """Parse a string column using the timestamp format identified by `format_no`."""
    return F.coalesce(
        *[F.when(format_no == f.number, f.parse(column)) for f in TIME_FORMATS]
    )


def is_time(column: str) -> Column:
    """Return whether a string column parses in any supported timestamp format."""
    return F.coalesce(*[f.parse(column) for f in reversed(TIME_FORMATS)]).isNotNull()


def add_minutes(timestamp: Column, minutes: Column | int) -> Column:
    """Add a whole number of minutes to a timestamp."""
    return timestamp + F.expr(_MINUTE) * minutes


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Return the minutes from `start` to `end`, truncated toward zero."""
    return quotient(end - start, F.expr(_MINUTE))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return quotient(end - start, F.expr(_MICROSECOND))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds from `start` to `end`."""
    return micros_between(start, end) / 1e6


def minutes_between(start: Column, end: Column) -> Column:
    """Return the fractional minutes from `start` to `end`."""
    return micros_between(start, end) / 6e7


def micros_since_year_one(timestamp: Column) -> Column:
    """Return the microseconds elapsed since 0001-01-01 00:00:00."""
    return micros_between(F.expr(_YEAR_ONE), timestamp)


def period_number(timestamp: Column, minutes: int = 1) -> Column:
    """Return the index of the clock-aligned period of length `minutes` containing the timestamp."""
    return quotient(whole_minutes_between(F.expr(_YEAR_ONE), timestamp), minutes)


def period_start(period_no: Column, minutes: int = 1) -> Column:
    """Return the start timestamp of the period with the given `period_number`."""
    return add_minutes(F.expr(_YEAR_ONE), period_no * minutes)


def year_month(timestamp: Column) -> Column:
    """Format a timestamp as year and month, e.g. 2025-03."""
    return F.substring(timestamp.cast("date").cast("string"), 1, 7)


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601 with microseconds, e.g. 2025-01-31T09:05:00.000000."""
    text = F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))
    return F.rpad(
        F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0"
    )
