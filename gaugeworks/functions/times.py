"""Arithmetic on timezone-naive timestamps (`TIMESTAMP_NTZ`).

Built-ins such as `date_trunc` and `unix_micros` convert through the session time zone, which shifts
timestamps that fall in a daylight saving gap. These helpers avoid that by using integer microseconds.
"""

from datetime import datetime, timedelta

from gaugeworks.functions import quoted
from gaugeworks.functions.numbers import floor_div

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1)
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\z"


def parse_timestamp(text: str) -> str:
    """Strictly parse `yyyy-MM-dd HH:mm:ss[.fraction]`. Null for any other format or an invalid date or time."""
    return f"if({text} RLIKE {quoted(_TIMESTAMP_PATTERN)}, try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def timestamp_literal(timestamp: datetime) -> str:
    """Format a naive datetime as a `TIMESTAMP_NTZ` literal."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"Expected a wall-clock time without a zone, got {timestamp}.")
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_micros(timestamp: str) -> str:
    """Convert a timestamp to microseconds since 1970-01-01 00:00:00."""
    return f"(({timestamp} - {timestamp_literal(EPOCH)}) div {_MICROSECOND})"


def from_micros(micros: str) -> str:
    """Convert epoch microseconds to a timestamp. Inverse of `to_micros`."""
    return f"({timestamp_literal(EPOCH)} + {_MICROSECOND} * ({micros}))"


def period_index(timestamp: str, period_micros: int) -> str:
    """Return the index of the fixed-length period containing the timestamp, counted from the epoch."""
    return floor_div(to_micros(timestamp), period_micros)


def period_start(timestamp: str, period_micros: int) -> str:
    """Return the start of the fixed-length period containing the timestamp.

    Uses Spark's tumbling window: only one is allowed per projection, and rows with a null timestamp are dropped.
    """
    return f"window({timestamp}, '{period_micros} microseconds').start"


def seconds_between(start: str, end: str) -> str:
    """Return the fractional seconds from `start` to `end`."""
    return f"((({end} - {start}) div {_MICROSECOND}) / {SECOND}D)"
