"""Lenient string-to-number conversions that return null for invalid input, regardless of ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number formats that are always safe to cast directly.
PLAIN_INTEGER = r"\d{1,18}+"
PLAIN_DECIMAL = r"\d++\.?+\d*+"

_DIGITS = r"(?:\d++\.?+\d*+|\.\d++)"
_INTEGER = rf"\A\s*+[+-]?{_DIGITS}\s*+\z"
_DECIMAL = rf"\A\s*+[+-]?(?:{_DIGITS}(?:[eE][+-]?\d++)?[dDfF]?|Infinity)\s*+\z"


def to_integer(text: Column) -> Column:
    """Parse a 64-bit integer, truncating any fraction. Return null for non-numeric text, exponents and overflow."""
    integer_part = F.substring_index(text, ".", 1).try_cast("bigint")
    implicit_zero = F.when(text.rlike(r"\A\s*+[+-]?\."), F.lit(0))
    return F.when(text.rlike(_INTEGER), F.coalesce(integer_part, implicit_zero))


def to_decimal(text: Column) -> Column:
    """Parse a double, allowing infinity. Return null for ``NaN`` and other non-numeric text."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above positive infinity."""
    return (value > -math.inf) & (value < math.inf)


def round_score(score: Column | str) -> Column:
    """Round a score to nine decimal places so that floating-point summation order does not affect ranking ties."""
    return F.round(score, 9)
