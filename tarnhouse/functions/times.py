"""Date and timestamp helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    length,
    lit,
    regexp_replace,
    substring,
    substring_index,
    translate,
    trunc,
    when,
)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:?\d\d)?"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how load timestamps are stored."""
    return datetime.now(UTC).replace(tzinfo=None)


def wall_clock(moment: date) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal; ``lit`` would add a zone."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def literal(value: object) -> Column:
    """Build a date-safe literal; ``lit`` fails on dates before 1000 AD and shifts some in 1582."""
    return lit(value.isoformat()).cast("date") if type(value) is date else lit(value)


def month_of(date_column: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_column, "month")


def format_folder_timestamp(timestamp_column: str) -> Column:
    """Format a timestamp column as a folder name, such as ``2025-04-01T06-00-00``."""
    return translate(col(timestamp_column).cast("string"), " :", "T-")


def parse_iso_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` date, returning null if it is invalid."""
    return when(text.rlike(rf"^{_DATE}\z"), text.try_cast("date"))


def parse_compact_date(text: Column) -> Column:
    """Parse a ``YYYYMMDD`` date, returning null if it is invalid."""
    iso_text = regexp_replace(text, r"^(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3")
    return when(length(text) == 8, parse_iso_date(iso_text))


def parse_wall_clock(text: Column) -> Column:
    """Parse an ISO timestamp with optional seconds as ``timestamp_ntz``, ignoring any offset."""
    return when(
        text.rlike(rf"^{_DATE}[T ]{_TIME_OF_DAY}\z"), text.try_cast("timestamp_ntz")
    )


def parse_timetable_seconds(text: Column) -> Column:
    """Parse ``H:MM:SS`` or ``HH:MM:SS`` as seconds into the service day. Hours may exceed 23."""
    hours = substring_index(text, ":", 1).try_cast("int")
    minutes = substring(text, -5, 2).try_cast("int")
    seconds = substring(text, -2, 2).try_cast("int")
    return when(
        text.rlike(r"^\d\d?:[0-5]\d:[0-5]\d\z"), hours * 3600 + minutes * 60 + seconds
    )
