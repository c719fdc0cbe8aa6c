"""Top-k helpers that stay distributed.

``top_n`` compiles to ``TakeOrderedAndProject``: each task keeps its own best
``n`` rows and only those reach the final merge.  ``top_n_per_group`` uses a
``row_number`` filter, for which Spark inserts a partial ``WindowGroupLimit``
before the shuffle, so a group with a very large number of candidates sends at
most ``n`` rows per map task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``df`` by ``order`` (which must be a total order), ranked 1..n."""
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, group: Sequence[str], n: int, order: Sequence[Column],
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (a total order within the group)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= n))


def sorted_small(*order: str | Column) -> Callable[[DataFrame], DataFrame]:
    """Sort a result that is small by construction (bounded by the calendar or a top-k).

    Use as ``df.transform(sorted_small("event_week"))``.  The rows are gathered
    into one partition and sorted there, which skips the sampling job a global
    ``orderBy`` runs to plan its range partitioning.  Not for results that
    grow with the data, such as one row per user.
    """
    return lambda df: df.coalesce(1).sortWithinPartitions(*order)


def gathered(df: DataFrame) -> DataFrame:
    """Gather a result that is small by construction into one partition.

    A window or sort over the gathered rows then needs no shuffle of its own.
    Only for results bounded by the calendar, a category list or a top-k.
    """
    return df.coalesce(1)
