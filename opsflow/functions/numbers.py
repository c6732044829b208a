"""Exact decimal arithmetic, so results do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, try_divide, when

MONEY = "decimal(28,10)"

_DECIMAL_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_UNDERFLOW_THRESHOLD = 1e-11


def parse_money(text: Column) -> Column:
    """Parse a decimal string, rounding half up to 10 places; null on invalid input or overflow.

    Accepts an optional sign, exponent and surrounding spaces.
    """
    # Treat underflow as zero: rounding 1e-999999999 as a decimal would process a billion digits.
    is_underflow = F.abs(text.try_cast("double")) < _UNDERFLOW_THRESHOLD
    has_exponent = text.contains("e") | text.contains("E")
    amount = when(has_exponent & is_underflow, lit("0")).otherwise(text)
    return when(text.rlike(_DECIMAL_PATTERN), amount).try_cast(MONEY)


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two 64-bit integers, rounding half up; null if the denominator is 0."""
    decimal_type = "decimal(19,0)"
    return F.round(
        try_divide(numerator.cast(decimal_type), denominator.cast(decimal_type)), scale
    )


def rounded_mean(value: Column, scale: int) -> Column:
    """Aggregate values with up to two decimal places into a mean, rounded half up.

    `avg` adds only four digits of scale, which can cause double-rounding errors in large groups.
    """
    return F.round(try_divide(F.sum(value).cast("decimal(28,2)"), count(value)), scale)
