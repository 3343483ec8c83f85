"""Event time from fractional epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole epoch seconds of 0001-01-01 00:00:00 UTC and 9999-12-31 23:59:59 UTC,
# the range a Spark timestamp can hold.
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799


def event_time(epoch_seconds: Column | str) -> Column:
    """Instant ``epoch_seconds`` after the epoch, truncated toward zero.

    Null for null, NaN, infinite, or out-of-range input.  The conversion never
    goes through a local-time string, so it does not depend on the session
    time zone, and the guard keeps ANSI casts from throwing.
    """
    x = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    usable = (
        x.isNotNull()
        & ~F.isnan(x)
        & (x > F.lit(MIN_EPOCH_SECOND - 1).cast("double"))
        & (x < F.lit(MAX_EPOCH_SECOND + 1).cast("double"))
    )
    return F.when(usable, F.timestamp_seconds(x.cast("long")))


def wall_clock_epoch(now: Column | None = None) -> Column:
    """Fractional epoch seconds of ``now`` (the query's current time by default)."""
    ts = F.current_timestamp() if now is None else now
    return F.unix_micros(ts) / F.lit(1_000_000.0)
