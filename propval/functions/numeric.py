"""Numeric column rules: safe ratios and placeholder prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den``; NULL when either is NULL or the divisor is 0 (never raises)."""
    return F.try_divide(F.col(num) if isinstance(num, str) else num, F.col(den) if isinstance(den, str) else den)


def positive_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` only where ``den > 0``, else NULL."""
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d > 0, ratio(num, d))


def repdigits(max_digits: int = 18) -> list[int]:
    """Integers of two or more repeats of one digit 1 to 8 (11, 222, ..., 88...8)."""
    return [d * (10**n - 1) // 9 for d in range(1, 9) for n in range(2, max_digits + 1)]


# Whole-number placeholders typed instead of a real price, besides the repeated digits.
SEQUENCE_PLACEHOLDERS = (12345678, 123456789)


def is_placeholder_price(price: Column) -> Column:
    """True for prices with at most one decimal whose integer part is a placeholder.

    Judged on the number: ``price == round(price, 1)`` and ``floor(price)`` in the
    repeated-digit set or the two digit sequences.  NULL price gives false.
    """
    values = repdigits() + list(SEQUENCE_PLACEHOLDERS)
    return F.coalesce((price == F.round(price, 1)) & F.floor(price).isin(values), F.lit(False))
