"""Display labels of the daily message and charts, as column expressions.

Ratios are rounded with exact integer arithmetic rather than by formatting a
double, so a value exactly halfway (1/8 = 12.5%) always rounds to even and no
binary representation error can move a label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(numerator: str | Column, denominator: str | Column,
                  scale: int = 1, decimals: int = 0) -> Column:
    """``numerator * scale / denominator`` rounded half to even to ``decimals`` places, as text.

    Inputs are non-negative integers.  Null when the denominator is null or 0.
    """
    unit = scale * 10 ** decimals
    p = _col(numerator).cast("long") * F.lit(unit)
    q = _col(denominator).cast("long")
    rem = F.pmod(p, q)
    floor = ((p - rem) / q).cast("long")
    up = (F.when(rem * 2 > q, F.lit(1))
          .when(rem * 2 == q, F.pmod(floor, F.lit(2)))
          .otherwise(F.lit(0)))
    value = floor + up
    if decimals == 0:
        text = value.cast("string")
    else:
        base = 10 ** decimals
        whole = ((value - F.pmod(value, F.lit(base))) / base).cast("long")
        text = F.concat(whole.cast("string"), F.lit("."),
                        F.lpad(F.pmod(value, F.lit(base)).cast("string"), decimals, "0"))
    return F.when(q > 0, text)


def percent_label(numerator: str | Column, denominator: str | Column, decimals: int = 0) -> Column:
    """Share as a percent label: ``'25%'``, or ``'25.0%'`` with one decimal."""
    return F.concat(rounded_ratio(numerator, denominator, 100, decimals), F.lit("%"))


def millions_label(count: str | Column) -> Column:
    """A count in millions with one decimal and no grouping: ``'1.2'`` for 1,234,567."""
    return rounded_ratio(count, F.lit(1_000_000), 1, 1)


def grouped_thousands(count: str | Column) -> Column:
    """An integer with thousands separated by one space: ``'1 234 567'``."""
    return F.translate(F.format_number(_col(count), 0), ",", " ")


def day_label(date: str | Column) -> Column:
    """A date as ``dd.mm.yyyy``."""
    return F.date_format(_col(date), "dd.MM.yyyy")
