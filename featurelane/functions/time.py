"""Event-time parsing, window labels and time arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event times are ISO-8601 UTC instants: date, 'T', time, optional fraction, 'Z'.
# They end with \z because $ would also match before a final line feed.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z\z"
ISO_INSTANT_SECONDS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"

_MICROS = 1_000_000


def parse_instant(text: Column, allow_fraction: bool = True) -> Column:
    """The instant named by an ISO UTC timestamp, or null.

    Accepts only ``YYYY-MM-DDTHH:MM:SS[.fraction]Z`` naming a real date and
    time (no offsets, no space for ``T``); a fraction is truncated to the
    microsecond. The UTC offset is part of the parse pattern, so the result
    does not depend on the session's time zone.
    """
    pattern = ISO_INSTANT if allow_fraction else ISO_INSTANT_SECONDS
    base = F.try_to_timestamp(F.concat(F.substring(text, 1, 19), F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    fraction = F.regexp_extract(text, r"\.(\d+)Z$", 1)
    micros = F.when(fraction == "", F.lit(0)).otherwise(
        F.rpad(F.substring(fraction, 1, 6), 6, "0").cast("long"))
    return F.when(text.rlike(pattern) & base.isNotNull(),
                  F.timestamp_micros(F.unix_micros(base) + micros))


def utc_text(ts: Column) -> Column:
    """``ts`` as ``YYYY-MM-DDTHH:MM:SSZ`` in UTC, whatever the session's time zone.

    Built from epoch seconds (a date from the day number, then the time of
    day), so no zone conversion and no daylight-saving ambiguity is involved.
    """
    seconds = F.unix_seconds(ts)
    day = F.floor(seconds / F.lit(86_400)).cast("int")
    of_day = F.pmod(seconds, F.lit(86_400))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(F.date_from_unix_date(day).cast("string"), F.lit("T"),
                    two(F.floor(of_day / 3600)), F.lit(":"), two(F.floor(F.pmod(of_day, F.lit(3600)) / 60)),
                    F.lit(":"), two(F.pmod(of_day, F.lit(60))), F.lit("Z"))


def window_label(window_end: Column) -> Column:
    """Label of a window: its end minus one second, as ``YYYY-MM-DDTHH:MM:SSZ``."""
    return utc_text(window_end - F.expr("INTERVAL 1 SECOND"))


def floor_time(ts: Column, seconds: int) -> Column:
    """Round down to a multiple of ``seconds`` since the epoch."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * _MICROS)))


def ceil_time(ts: Column, seconds: int) -> Column:
    """Round up to a multiple of ``seconds`` since the epoch (unchanged when on one)."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros + F.pmod(-micros, F.lit(seconds * _MICROS)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(_MICROS))


def window_end(label: Column) -> Column:
    """The end of the window that a label names, one second after it; null for any other text."""
    return parse_instant(label, allow_fraction=False) + F.expr("INTERVAL 1 SECOND")
