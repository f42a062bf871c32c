"""Exact money arithmetic and the two rounding rules the reports use.

Money is summed as DECIMAL so that totals do not depend on row order or on how
the data is partitioned. Two roundings appear in the reports:

* ``round_money`` — round an exact decimal half to even (banker's rounding).
* ``round_half_even`` — round a double statistic (a mean, a ratio) half to even
  as ``rint(x * 10^n) / 10^n``, the rule of NumPy and pandas ``round``.
* ``round_binary`` — round a double by its exact binary value, exact ties to
  even (what Python's built-in ``round`` does), so 0.15 becomes 0.1.

Means and ratios are taken in double from exact decimal sums: the sum is exact
and independent of partitioning, and only the final division is floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit prices are taken to four decimals; line totals and sums keep that scale.
PRICE_TYPE = "decimal(18,4)"
MONEY_TYPE = "decimal(38,4)"


def price_decimal(price: Column) -> Column:
    """Price as an exact decimal; NaN and infinities give null."""
    return F.when(F.isnan(price), F.lit(None)).otherwise(price).try_cast(PRICE_TYPE)


def line_total_decimal(quantity: Column, price: Column) -> Column:
    """Exact quantity x price; null when either is null or the price is NaN."""
    return (quantity.cast("decimal(20,0)") * price_decimal(price)).cast(MONEY_TYPE)


def round_money(value: Column, scale: int = 2) -> Column:
    """Round an exact decimal half to even and return a double."""
    return F.bround(value, scale).cast("double")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator in double (exact inputs cast once); null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def round_half_even(value: Column, digits: int = 2) -> Column:
    """rint(x * 10^digits) / 10^digits on a double, ties to even."""
    scale = float(10 ** digits)
    return F.rint(value * F.lit(scale)) / F.lit(scale)


def round_binary(value: Column, digits: int = 1) -> Column:
    """Round a double by its exact binary value, ties to even, as a double.

    ``format_number`` rounds half-even on the exact binary expansion; the
    grouping commas it inserts above 1,000 are removed before the cast back.
    """
    text = F.regexp_replace(F.format_number(value, digits), ",", "")
    return F.when(value.isNull() | F.isnan(value), value).otherwise(text.cast("double"))
