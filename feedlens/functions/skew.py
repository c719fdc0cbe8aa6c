"""Joins in which one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than this share of the rows is hot, so there are fewer than 1,000 of them.
HOT_SHARE = 0.001


def join_groups(rows: DataFrame, groups: DataFrame, key: str, total: int, size: str = "size") -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per ``key`` and its number of rows in ``size``.

    ``total`` is the number of rows.  Hot groups are sent to every task, so
    their rows stay where they are; only the others meet by key.
    """
    is_hot = F.col(size) > total * HOT_SHARE
    hot = F.broadcast(groups.where(is_hot))
    return rows.join(hot, key).unionByName(
        rows.join(F.broadcast(groups.where(is_hot).select(key)), key, "left_anti").join(groups.where(~is_hot), key))
