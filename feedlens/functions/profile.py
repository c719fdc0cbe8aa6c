"""Profile categories used by the demographic metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands of the report: '0-19', then five-year bands from 20 to 39, then '40+'.
# Each band includes its lower bound.  A null age falls in the last band.
AGE_BAND_EDGES = (20, 25, 30, 35, 40)
GENDER_CODE_MALE = 0


def age_band(column: str = "age", edges: tuple[int, ...] = AGE_BAND_EDGES) -> Column:
    """The band label of an age: ``'0-19'``, ``'20-24'`` ... ``'35-39'`` or ``'40+'``."""
    age = F.col(column)
    expr = F.when(age < edges[0], F.lit(f"0-{edges[0] - 1}"))
    for low, high in zip(edges, edges[1:]):
        expr = expr.when(age < high, F.lit(f"{low}-{high - 1}"))
    return expr.otherwise(F.lit(f"{edges[-1]}+"))


def gender_label(column: str = "gender") -> Column:
    """``'male'`` for code 0 and ``'female'`` for anything else, null and 2 included."""
    return F.when(F.col(column) == GENDER_CODE_MALE, F.lit("male")).otherwise(F.lit("female"))
