"""UTC time arithmetic that gives the same answer in every session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakemap.functions.columns import ColumnLike, as_column

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

_ISO_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def time_bucket_index(time: ColumnLike, seconds: int, shift_s: int = 0) -> Column:
    """Number of the slot of ``seconds``, counted from the epoch, that holds ``time`` moved by ``shift_s``."""
    micros = F.unix_micros(as_column(time)) + shift_s * MICROS_PER_SECOND
    width = F.lit(seconds * MICROS_PER_SECOND)
    return F.call_function("div", micros - F.pmod(micros, width), width)


def time_bucket_start(time: ColumnLike, seconds: int) -> Column:
    """Start of the slot that holds ``time``, such as its clock hour."""
    return F.timestamp_seconds(time_bucket_index(time, seconds) * seconds)


def utc_date(time: ColumnLike) -> Column:
    """Calendar date in UTC."""
    return F.date_from_unix_date(time_bucket_index(time, SECONDS_PER_DAY).cast("int"))


def micros_between(earlier: ColumnLike, later: ColumnLike) -> Column:
    """Exact length of an interval."""
    return F.unix_micros(as_column(later)) - F.unix_micros(as_column(earlier))


def within(earlier: ColumnLike, later: ColumnLike, seconds: int) -> Column:
    """Whether both times are known and the second is at most ``seconds`` after the first."""
    return F.coalesce(
        micros_between(earlier, later) <= seconds * MICROS_PER_SECOND, F.lit(False)
    )


def parse_utc_timestamp(text: Column) -> Column:
    """A real time written like ``2025-01-31T23:59:00``, as UTC; null for any other text."""
    return F.when(
        text.rlike(_ISO_TIME_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )
