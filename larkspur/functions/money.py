"""Exact decimal money arithmetic.

Spark's ``avg`` over a decimal keeps six places, so rounding it to cents can
round twice and be a cent off. These helpers keep sums and counts apart and
compare or round with whole-number decimal arithmetic, so no binary floating
point or intermediate rounding is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from larkspur.schema import MAX_MONEY, MEAN, MONEY, TOTAL

COUNT_DEC = DecimalType(18, 0)   # a row count as an exact decimal
UNITS = DecimalType(38, 0)       # a money value in whole cents


def count_dec(n: Column) -> Column:
    return n.cast(COUNT_DEC)


def exceeds_mean(value: Column, total: Column, n: Column) -> Column:
    """value > total / n, exactly (n > 0), as value * n > total."""
    return value * count_dec(n) > total


def exact_mean(total: Column, n: Column) -> Column:
    """total / n as a decimal; exact enough to order means (null when n is 0)."""
    return F.when(n > 0, total / count_dec(n))


def rounded_mean(total: Column, n: Column, out: DecimalType = MEAN) -> Column:
    """total / n rounded to cents with halves away from zero, computed exactly.

    With c the total in whole cents, the rounded magnitude in cents is
    floor((2|c| + n) / 2n); the sign is that of the total. Null when n is 0.
    """
    cents = (total * F.lit(100)).cast(UNITS)
    num = F.abs(cents) * F.lit(2) + count_dec(n)
    den = count_dec(n) * F.lit(2)
    magnitude = ((num - num % den) / den).cast(UNITS)
    signed = F.when(cents < 0, -magnitude).otherwise(magnitude)
    return F.when(n > 0, (signed / F.lit(100)).cast(out))


def round_cents(amount: Column) -> Column:
    """Round a decimal to two places, halves away from zero (1.005 -> 1.01)."""
    return F.round(amount, 2)


def fits_money(rounded: Column) -> Column:
    """Whether a rounded amount fits a decimal(10,2) money column."""
    return F.abs(rounded) <= F.lit(MAX_MONEY).cast(TOTAL)


def to_money(rounded: Column) -> Column:
    """Cast a rounded amount that fits to decimal(10,2); null otherwise."""
    return F.when(fits_money(rounded), rounded.cast(MONEY))


def zero_total() -> Column:
    return F.lit(0).cast(TOTAL)
