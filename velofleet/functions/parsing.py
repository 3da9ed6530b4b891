"""Strict text-to-value parsing for feed fields.

A feed time must look like ``2021-04-20 10:11:12.5 UTC``: date, a space or ``T``, a clock
time, an optional fraction of 1 to 9 digits and an optional zone (`` UTC``, ``Z`` or an
offset). Spark's own cast also accepts shapes such as ``2021`` or a bare clock time, so the
shape is checked first; a string of the right shape that names no real instant (minute 69,
30 February) is an overflow rather than a format error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Shape of a feed timestamp (zone optional; a missing zone means UTC).
TIME_SHAPE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,9})?( UTC|Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

# Shape of a plain decimal number: optional sign, digits with an optional point, optional
# exponent, and nothing after it, a newline included. Commas, currency signs and words such as N/A do not match.
NUMBER_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: str | Column) -> Column:
    """Timestamp of a well-shaped feed time, else NULL. Times without a zone are UTC."""
    c = _col(c)
    zoned = F.when(has_zone(c), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(TIME_SHAPE), zoned.try_cast(T.TimestampType()))


def has_zone(c: Column) -> Column:
    """Whether a well-shaped time ends in a zone: `` UTC``, ``Z`` or ``+hh:mm``/``-hh:mm``.

    Plain suffix tests: cheaper than a second regular expression per value.
    """
    return c.endswith("Z") | c.endswith(" UTC") | F.substring(c, -6, 1).isin("+", "-")


def parse_number(c: str | Column, data_type: T.DataType = T.DoubleType()) -> Column:
    """Numeric value of a well-shaped number, else NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_SHAPE), c.try_cast(data_type))


def zero_to_null(c: str | Column) -> Column:
    """A coordinate of exactly 0 means unknown."""
    c = _col(c)
    return F.when(c != F.lit(0.0), c)
