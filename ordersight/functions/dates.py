"""Date and duration expressions on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Review date text is accepted only in this exact layout (after trimming spaces).
REVIEW_DATE_LAYOUT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"

MICROS_PER_DAY = 86_400_000_000.0


def parse_strict_timestamp(text: Column) -> Column:
    """Text -> timestamp_ntz when it is exactly ``yyyy-MM-dd HH:mm:ss`` and a real time, else null.

    Day-first text, impossible dates (Feb 30) and hours above 23 give null
    rather than an error, so one bad row never stops a job.
    """
    t = F.trim(text)
    ok = t.rlike(REVIEW_DATE_LAYOUT)

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).cast("int")

    sec = F.substring(t, 18, 2).cast("decimal(16,6)")
    parsed = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), sec)
    return F.when(ok, parsed)


def is_unreadable_text(text: Column, parsed: Column) -> Column:
    """True when text is non-empty after trimming but did not parse."""
    return F.coalesce((F.length(F.trim(text)) > 0) & parsed.isNull(), F.lit(False))


def days_between(start: Column, end: Column) -> Column:
    """Signed fractional days from ``start`` to ``end``; null if either is null."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(MICROS_PER_DAY)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def from_epoch_micros(micros: Column) -> Column:
    """Inverse of :func:`epoch_micros`."""
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
