"""Arithmetic on timezone-naive timestamps.

Spark's ``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts timestamps that fall
in a daylight saving time (DST) gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 with microseconds and no time zone.
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")


def truncate_to_second(timestamp: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    return _floor_timestamp(timestamp, seconds=1)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return _floor_timestamp(timestamp, seconds=3600)


def _floor_timestamp(timestamp: Column, seconds: int) -> Column:
    # Offsets from 0001-01-01 are never negative, so truncation always rounds down.
    elapsed = timestamp.cast("timestamp_ntz") - F.lit("0001-01-01").cast(
        "timestamp_ntz"
    )
    whole_seconds = elapsed.cast("bigint")
    return timestamp - (
        elapsed - (whole_seconds - whole_seconds % seconds).cast("interval second")
    )
