"""Scalar column expressions used throughout the jobs.

Everything here is a built-in Spark expression, so it is evaluated inside
whole-stage generated code; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A dotted quad: four runs of ASCII digits, each with optional surrounding
# white space.  Octets are deliberately not range-checked.
_IP_PATTERN = r"^\s*([0-9]+)\s*\.\s*([0-9]+)\s*\.\s*([0-9]+)\s*\.\s*([0-9]+)\s*$"

# Zone-less timestamp text 'YYYY-MM-DD HH:MM:SS'.
_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

_DAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ip_to_int(c) -> Column:
    """Dotted-quad text to a 64-bit integer a*2^24 + b*2^16 + c*2^8 + d.

    NULL unless the text is exactly four digit runs separated by dots (white
    space around each run allowed).  Arithmetic overflow also gives NULL.
    """
    c = _col(c)
    parts = [F.regexp_extract(c, _IP_PATTERN, i).try_cast("bigint") for i in range(1, 5)]
    value = parts[3]
    for shift, part in zip((8, 16, 24), (parts[2], parts[1], parts[0])):
        value = F.try_add(F.try_multiply(part, F.lit(1 << shift)), value)
    return F.when(c.rlike(_IP_PATTERN), value)


def parse_timestamp(c) -> Column:
    """Text 'YYYY-MM-DD HH:MM:SS' to TIMESTAMP_NTZ; any other text gives NULL."""
    c = _col(c)
    return F.when(c.rlike(_TS_PATTERN), c.try_cast("timestamp_ntz"))


def hour_of_day(ts) -> Column:
    """Hour 0-23 of a timestamp."""
    return F.hour(_col(ts))


def day_of_week(ts) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(_col(ts))


def day_name(ts) -> Column:
    """'Mon' ... 'Sun'."""
    names = F.array(*[F.lit(n) for n in _DAY_NAMES])
    return F.element_at(names, day_of_week(ts) + 1)


def hours_between(later, earlier) -> Column:
    """Signed, fractional hours from ``earlier`` to ``later``."""
    micros = F.timestamp_diff("MICROSECOND", _col(earlier), _col(later))
    return micros.cast("double") / F.lit(3.6e9)


def cyclic_hour(seconds) -> Column:
    """Elapsed seconds to hour of the day in [0, 24), also for negative input."""
    return F.pmod(_col(seconds) / F.lit(3600.0), F.lit(24.0))


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values pass through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_missing(c, is_double: bool) -> Column:
    """NULL, or NaN for a floating-point column."""
    c = _col(c)
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()
