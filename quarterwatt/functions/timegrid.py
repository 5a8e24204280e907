"""Column expressions for the quarter-hour grid and the local calendar.

All timestamps are ``timestamp_ntz`` values in UTC. Local time is used only to label days, hours
and months, which keeps the repeated autumn hour unambiguous and gives DST transition days their 92
or 100 quarter-hours.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterwatt.functions.columns import ColumnOrName, as_column, anchor_pattern
from quarterwatt.functions.numbers import floor_divide

LOCAL_ZONE = "Europe/Berlin"
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The first epoch millisecond of the year 10000.
END_OF_CALENDAR_MILLIS = 253_402_300_800_000

# Casting between the two timestamp types applies the session time zone. Given any format,
# to_timestamp_ntz and to_timestamp_ltz change only the type, which is exact and has no overhead.
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def from_instant(instant: ColumnOrName) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return F.to_timestamp_ntz(instant, F.lit(_TIMESTAMP_FORMAT))


def to_instant(time: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to a ``timestamp``."""
    return F.to_timestamp_ltz(time, F.lit(_TIMESTAMP_FORMAT))


def epoch_micros(time: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return F.unix_micros(to_instant(time))


def from_epoch(value: ColumnOrName, unit: timedelta) -> Column:
    """Convert a Unix epoch value in ``unit`` to a timestamp, truncating fractional units."""
    return from_instant(
        F.timestamp_micros(as_column(value).cast("bigint") * to_micros(unit))
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return epoch_micros(end) - epoch_micros(start)


def count_whole_periods(
    start: ColumnOrName, end: ColumnOrName, interval: timedelta = QUARTER_HOUR
) -> Column:
    """Count the whole periods between two timestamps."""
    return floor_divide(micros_between(start, end), to_micros(interval))


def period_number(time: ColumnOrName, interval: timedelta = QUARTER_HOUR) -> Column:
    """Return the index of the period containing a timestamp, counted from the Unix epoch."""
    return floor_divide(epoch_micros(time), to_micros(interval))


def floor_time(time: ColumnOrName, interval: timedelta = QUARTER_HOUR) -> Column:
    """Round a timestamp down to the start of its period."""
    micros = epoch_micros(time)
    return from_instant(
        F.timestamp_micros(micros - F.pmod(micros, to_micros(interval)))
    )


def on_quarter_hour(time: ColumnOrName) -> Column:
    """Return whether a timestamp is aligned to the quarter-hour grid."""
    return epoch_micros(time) % to_micros(QUARTER_HOUR) == 0


def format_hour(time: ColumnOrName) -> Column:
    """Format a timestamp's UTC hour for use in a directory name, e.g. ``2025-03-30T09``."""
    return F.translate(
        F.substring_index(as_column(time).cast("string"), ":", 1), " ", "T"
    )


def local_date(time: ColumnOrName) -> Column:
    """Return the local calendar date of a timestamp."""
    return _local_time(time).cast("date")


def local_month(time: ColumnOrName) -> Column:
    """Return the first day of a timestamp's local month."""
    return F.trunc(local_date(time), "month")


def local_hour(time: ColumnOrName) -> Column:
    """Return the local hour of a timestamp, from 0 to 23."""
    return F.hour(_local_time(time))


def delivery_date(time: ColumnOrName = "delivery_start") -> Column:
    """Return ``delivery_date``, the local date used to partition and aggregate time series."""
    return local_date(time).alias("delivery_date")


def local_midnight(day: ColumnOrName) -> Column:
    """Return the UTC timestamp at which a local date begins."""
    wall_clock_time = to_instant(as_column(day).cast("timestamp_ntz"))
    return from_instant(F.to_utc_timestamp(wall_clock_time, LOCAL_ZONE))


def quarter_hours_in(day: ColumnOrName) -> Column:
    """Return the number of quarter-hours in a local date: 92, 96 or 100."""
    return count_whole_periods(local_midnight(day), local_midnight(F.date_add(day, 1)))


def day_grid(day: ColumnOrName) -> Column:
    """Return an array of the start timestamps of all quarter-hours in a local date."""
    last_start = local_midnight(F.date_add(day, 1)) - QUARTER_HOUR
    return F.sequence(local_midnight(day), last_start, F.lit(QUARTER_HOUR))


def parse_time(text: ColumnOrName, pattern: str, iso_template: str) -> Column:
    """Parse a timestamp strictly; return null unless the whole string matches and is a valid time.

    ``iso_template`` arranges the capture groups of the regex ``pattern`` (``$1``, ``$2``, ...)
    as ``yyyy-MM-dd[ HH:mm[:ss[.SSSSSS]]]``.
    """
    text = as_column(text)
    pattern = anchor_pattern(pattern)
    time = F.regexp_replace(text, pattern, iso_template).try_cast("timestamp_ntz")
    return F.when(text.rlike(pattern), time)


def _local_time(time: ColumnOrName) -> Column:
    # Several times faster than convert_timezone, which repeats the time zone lookup for every row.
    return from_instant(F.from_utc_timestamp(to_instant(time), LOCAL_ZONE))
