"""Calendar column helpers shared by the warehouse build and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """A date as the integer yyyyMMdd, computed arithmetically (no string round trip)."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from `earlier` to `later`; negative when `later` is earlier."""
    return F.datediff(later, earlier)


def fractional_days(later_ts: Column, earlier_date: Column) -> Column:
    """Exact days, with fraction, from midnight of a date to a timestamp, as decimal."""
    micros = F.timestamp_diff("MICROSECOND", earlier_date.cast("timestamp_ntz"), later_ts)
    return micros.cast("decimal(38,0)")


MICROS_PER_DAY = 86_400_000_000


_EPOCH_NTZ = "1970-01-01 00:00:00"


def ntz_to_instant(ts_ntz: Column) -> Column:
    """A zone-less timestamp as the instant with the same wall clock in UTC.

    Computed from microseconds since the epoch, so the session time zone
    plays no part; used where Spark needs an instant, such as watermarks.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), ts_ntz)
    return F.timestamp_micros(micros)


def instant_to_ntz(ts: Column) -> Column:
    """Inverse of ntz_to_instant: the UTC wall clock of an instant, without zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))
