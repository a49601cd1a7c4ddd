"""Time bucketing and parsing of date parts.

Every expression here is independent of the session time zone: buckets are
computed on epoch microseconds and parsed times carry an explicit UTC offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = 1_000_000


def floor_time(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that holds ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * _MICROS)))


def shift_time(ts: Column, seconds: Column | int) -> Column:
    """``ts`` moved by a whole number of seconds."""
    if isinstance(seconds, int):
        seconds = F.lit(seconds)
    return F.timestamp_micros(F.unix_micros(ts) + seconds.cast("bigint") * _MICROS)


def time_from_parts(year: Column, month: Column, date: Column, time: Column) -> Column:
    """Read date parts as a UTC timestamp, NULL when they form no valid time.

    year is four digits, month an English three-letter name, date one or two
    digits and time ``HH:mm:ss``.  Any offset the source carried is ignored.
    """
    well_formed = (
        year.rlike("^[0-9]{4}$")
        & month.rlike("^[A-Za-z]{3}$")
        & date.rlike("^[0-9]{1,2}$")
        & time.rlike("^[0-9]{2}:[0-9]{2}:[0-9]{2}$")
    )
    text = F.concat_ws(" ", year, month, date, time, F.lit("+0000"))
    return F.when(well_formed, F.try_to_timestamp(text, F.lit("yyyy MMM d HH:mm:ss Z")))
