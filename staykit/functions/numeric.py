"""Numeric column functions: lenient parsing, exact rounded means, plain decimal text.

All are built from Spark SQL expressions so they stay inside whole-stage code
generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text is a number when, after surrounding white space, it is an optional sign,
# digits and an optional fraction. '37,2', 'n/a', 'NaN' and '' are not numbers.
PLAIN_DECIMAL_PATTERN = r"^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$"

# Each value enters an exact mean as a six-place decimal of up to 38 digits.
TERM_TYPE = T.DecimalType(38, 6)
# Values from here on are summed apart, as doubles; a trillion smaller ones fit the decimal sum.
HUGE = 1e20
# From this sum on, cents are beyond a double's precision and the mean is a plain quotient.
EXACT_LIMIT = 1e15


def finite_or_null(c: Column) -> Column:
    """The value, or null for NaN and positive or negative infinity."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def plain_decimal_value(text: Column) -> Column:
    """Parses plain decimal text to a double; anything else becomes null."""
    digits = F.regexp_extract(text, PLAIN_DECIMAL_PATTERN, 1)
    return F.when(digits != "", digits.cast("double"))


def measure_value(c: Column, data_type: T.DataType) -> Column:
    """A measure as a finite double, whatever type it arrives in.

    Numeric columns lose NaN and infinity; text keeps only plain decimal
    numbers; any other type is read through its text form.
    """
    if isinstance(data_type, T.NumericType):
        return finite_or_null(c.cast("double"))
    if isinstance(data_type, T.StringType):
        return plain_decimal_value(c)
    return plain_decimal_value(c.cast("string"))


def exact_term(value: Column) -> Column:
    """The exact decimal a value contributes to a sum (null for huge values)."""
    return F.when(F.abs(value) < F.lit(HUGE), value.try_cast(TERM_TYPE))


def huge_term(value: Column) -> Column:
    """A value too large for the exact sum, which is summed as a double; null for others."""
    return F.when(F.abs(value) >= F.lit(HUGE), value)


def rounded_mean(total: Column, n: Column, places: int = 2, huge: Column | None = None) -> Column:
    """Mean of ``n`` values whose exact decimal sum is ``total``, rounded half up.

    Halves round away from zero, as Spark's ``round`` does. The magnitude is
    rounded with exact decimal arithmetic, floor((2*|S|*10^p + n) / (2n)), and
    the sign put back, so the result does not depend on the order in which
    partitions were summed. Sums from ``EXACT_LIMIT`` on are divided as doubles.
    ``huge`` is the sum of the values that ``total`` leaves out, null if there are
    none. Null when ``n`` is 0 or null.
    """
    scale = 10 ** places
    num = F.abs(total) * F.lit(2 * scale) + n
    den = n * F.lit(2)
    whole = ((num - F.pmod(num, den)) / den).cast("long")
    signed = F.when(total < 0, -whole).otherwise(whole)
    large = F.abs(total.cast("double")) >= F.lit(EXACT_LIMIT)
    mean = F.when((n > 0) & large, F.round(total.cast("double") / n, places)).when(
        n > 0, signed.cast("double") / F.lit(float(scale)))
    if huge is None:
        return mean
    return F.when(huge.isNotNull(), (huge + F.coalesce(total.cast("double"), F.lit(0.0))) / n).otherwise(mean)


def plain_decimal_text(c: Column) -> Column:
    """Double to text in shortest round-trip form with a point and no exponent.

    Spark prints magnitudes from 1e7 up and below 1e-3 with an exponent
    (1.0E7, 1.0E-4). Those go through a decimal, whose text is positional,
    and lose padding zeros ('10000000.0', '0.0001'). Beyond 1e28, and for
    digits past the 37th decimal place, the exponent form is kept. Null stays null.
    """
    s = c.cast("string")
    as_decimal = (F.when(F.abs(c) >= F.lit(1e7), c.try_cast(T.DecimalType(38, 10)).cast("string"))
                  .otherwise(c.try_cast(T.DecimalType(38, 37)).cast("string")))
    trimmed = F.regexp_replace(F.regexp_replace(as_decimal, "0+$", ""), "[.]$", ".0")
    return F.when(F.instr(s, "E") > 0, F.coalesce(trimmed, s)).otherwise(s)
