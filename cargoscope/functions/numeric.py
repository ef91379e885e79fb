"""Exact decimal rounding for averages and rates.

Reports round averages and percentages half away from zero from exact values.
Spark's ``avg`` of a decimal keeps only four extra digits and a decimal
division is itself rounded, so rounding that result again can be off by one
unit in the last place. These helpers divide in whole units instead: the
numerator is scaled to an integer number of result units and the quotient is
rounded with an integer remainder test, all in JVM-side decimal arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(num: Column, den: Column, places: int, precision: int = 38) -> Column:
    """num / den rounded half away from zero to `places`, as decimal(precision, places).

    `num` must be an exact number (integer or decimal with scale <= places).
    NULL when either side is NULL or den is 0.
    """
    unit = 10**places
    scaled = (num * F.lit(unit)).cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    a = F.abs(scaled)
    rem = a % d
    whole = ((a - rem) / d).cast("decimal(38,0)")
    rounded = whole + F.when(rem * 2 >= d, F.lit(1)).otherwise(F.lit(0))
    signed = F.when(scaled < 0, -rounded).otherwise(rounded)
    value = (signed / F.lit(unit)).cast(f"decimal({precision},{places})")
    return F.when(d.isNull() | (d == 0) | scaled.isNull(), F.lit(None)).otherwise(value)


def exact_avg(col: Column, places: int, precision: int = 38) -> Column:
    """Average of non-NULL values, rounded half away from zero; an aggregate expression."""
    return round_ratio(F.sum(col), F.count(col), places, precision)


def round_half_up(col: Column, places: int, precision: int = 38) -> Column:
    """Round an exact decimal half away from zero (Spark's ``round`` is HALF_UP)."""
    return F.round(col, places).cast(f"decimal({precision},{places})")


def percent(part: Column, whole: Column, places: int = 1) -> Column:
    """part / whole * 100 rounded half away from zero; NULL when whole is 0."""
    return round_ratio(part * F.lit(100), whole, places, 10)
