"""Date, hour and age helpers. Timestamps are epoch milliseconds; dates are UTC unless shifted."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartpulse.functions import ColumnOrName, as_column
from cartpulse.functions.numbers import bucket_index, integer

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_END_OF_YEAR_9999_MS = 253_402_300_799_999
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def utc_date(timestamp_ms: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(bucket_index(timestamp_ms, DAY_MS).cast("int"))


def hour_label(hour: ColumnOrName) -> Column:
    """Format an hour of the day as a zero-padded two-digit string."""
    return F.lpad(as_column(hour).cast("string"), 2, "0")


def utc_hour(timestamp_ms: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp as a two-digit string."""
    return hour_label(F.pmod(bucket_index(timestamp_ms, HOUR_MS), F.lit(24)))


def explode_hours() -> Column:
    """Generate one row for each hour from "00" to "23"."""
    return F.explode(F.transform(F.sequence(F.lit(0), F.lit(23)), hour_label))


def to_local_ms(timestamp_ms: ColumnOrName, time_zone: str) -> Column:
    """Shift a timestamp so that its UTC date and hour match the local time in `time_zone`."""
    return F.unix_millis(
        F.from_utc_timestamp(F.timestamp_millis(timestamp_ms), time_zone)
    )


def real_date(text: ColumnOrName) -> Column:
    """Parse a `yyyy-MM-dd` string; null unless it is a valid date in exactly that format."""
    text = as_column(text)
    return F.when(text.rlike(_DATE_PATTERN + r"\z"), text.try_cast("date"))


def real_time_ms(text: ColumnOrName) -> Column:
    """Parse a UTC `yyyy-MM-dd HH:mm:ss` string to epoch ms; null if malformed or invalid."""
    is_well_formed = as_column(text).rlike(
        _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
    )
    return F.when(
        is_well_formed, F.unix_millis(F.concat(text, F.lit("Z")).try_cast("timestamp"))
    )


def epoch_ms(text: ColumnOrName) -> Column:
    """Parse epoch milliseconds; null unless the value is an integer in the years 1970 to 9999."""
    timestamp_ms = integer(text, "bigint")
    return F.when(timestamp_ms.between(0, _END_OF_YEAR_9999_MS), timestamp_ms)


def age_on(birth_date: ColumnOrName, as_of_date: ColumnOrName) -> Column:
    """Return age by the shop's definition: full 365-day periods since birth, not calendar years."""
    return (F.datediff(as_of_date, birth_date) / 365).cast("int")


def midnight_ms(day: datetime.date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return (day - datetime.date(1970, 1, 1)).days * DAY_MS


def in_date_range(
    day: ColumnOrName, start_date: datetime.date | None, end_date: datetime.date | None
) -> Column:
    """Check whether a date is in an inclusive range. A bound of None leaves that end unbounded."""
    return as_column(day).between(
        start_date or as_column(day), end_date or as_column(day)
    )
