"""Exact decimal arithmetic for ratios and percentages.

Spark divides decimals to a limited scale and then rounds, so rounding that quotient again to two places can be off
by a cent when the exact ratio sits just below a half. These helpers work on unscaled integers instead: the
numerator and denominator are brought to a common scale, multiplied out in decimal(38,0), and divided with an
integral division whose remainder decides the rounding. The result is the exact ratio rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def unscaled(col: Column | str, scale: int) -> Column:
    """The value times 10**scale as an exact integer (decimal(38,0)); `scale` must cover the column's scale."""
    c = F.col(col) if isinstance(col, str) else col
    return (c.cast("decimal(38,{})".format(scale)) * F.lit(10**scale).cast(_INT)).cast(_INT)


def round_div(num: Column, den: Column, places: int = 2, multiplier: int = 1, out_type: str = "decimal(18,2)") -> Column:
    """multiplier × num ÷ den, rounded to `places` decimals half away from zero, from the exact ratio.

    num and den must be exact integers (integral types or decimal(38,0)); NULL when den is 0 or either is NULL.
    """
    n = num.cast(_INT) * F.lit(multiplier * 10**places).cast(_INT)
    d = den.cast(_INT)
    an = F.abs(n)
    ad = F.abs(d)
    # floor((2|n| + |d|) / (2|d|)) is |n|/|d| rounded half up; the sign is restored afterwards.
    q = ((an * 2 + ad) - F.pmod(an * 2 + ad, ad * 2)) / (ad * 2)
    q = q.cast(_INT)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    scaled = signed.cast("decimal(38,{})".format(places)) / F.lit(10**places).cast(_INT)
    return F.when(d != 0, scaled.cast(out_type))


def money_ratio(num: Column, den: Column, multiplier: int = 1, places: int = 2, out_type: str = "decimal(18,2)") -> Column:
    """Exact ratio of two money amounts with at most two decimals, rounded half away from zero."""
    return round_div(unscaled(num, 2), unscaled(den, 2), places=places, multiplier=multiplier, out_type=out_type)


def money_per_count(amount: Column, count: Column, places: int = 2, out_type: str = "decimal(18,2)") -> Column:
    """Exact amount ÷ count (an average), rounded half away from zero to `places` decimals."""
    return round_div(unscaled(amount, 2), count.cast(_INT) * F.lit(100).cast(_INT), places=places, out_type=out_type)


def percent(num: Column, den: Column, places: int = 2, out_type: str = "decimal(10,2)") -> Column:
    """100 × num ÷ den of two counts, rounded half away from zero."""
    return round_div(num, den, places=places, multiplier=100, out_type=out_type)
