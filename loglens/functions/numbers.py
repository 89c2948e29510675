"""Strict text-to-number conversions for log fields and amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal integer with an optional sign.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Decimal number of seconds: digits with an optional fraction ("0.155", "3.", ".5").
SECONDS_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# Amount text: optional sign, digits with optional fraction, optional exponent.
AMOUNT_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# The same in parts: digits before the point, after it, and the exponent.
AMOUNT_PARTS = r"^[+-]?([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def byte_count(token: Column | str) -> Column:
    """Bytes field: ``-`` is 0, a decimal integer is itself, anything else (``12k``) NULL."""
    t = _col(token)
    return (
        F.when(t == F.lit("-"), F.lit(0).cast("bigint"))
        .when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))
    )


def seconds_to_ms(token: Column | str) -> Column:
    """Seconds text to whole milliseconds, truncated after a floating-point multiply.

    The product is taken in double precision, as the log reports always
    have, so ``1.001`` s gives 1000 ms.  ``-``, ``NaN`` and other text give NULL.
    """
    t = _col(token)
    ms = t.try_cast("double") * F.lit(1000.0)
    return F.when(t.rlike(SECONDS_TEXT), F.when(F.abs(ms) < F.lit(9.2e18), ms.cast("bigint")))
