"""Error bounds of the retention curve, by redrawing its users.

A redrawn audience holds every user a random number of times, with all its
active days.  Users with the same days are drawn together: the copies of k
such users follow a Poisson distribution of mean k.  So the cost depends on how
many different patterns of days there are, not on the number of users.  Draws
are seeded by the pattern, and rows in any order give the same bounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.dates import DateLike, retention_window, time_within
from feedlens.functions.topk import gathered, sorted_small
from feedlens.operators.retention import CHANNELS, LOOKBACK_DAYS, cohort_retention, retention_curve


def day_patterns(activity: DataFrame, as_of: DateLike, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """How many ``users`` of each ``source`` share the same active days in the window.

    ``offsets`` lists them as days after the first, once per service; ``reach``
    is the number of days from the first to the end of the window.
    """
    first, last = retention_window(as_of, lookback_days)
    days = (activity.where(time_within(first, last) & F.col("source").isin(*CHANNELS))
            .select("source", "user_id", "event_date", "service").distinct())
    per_user = days.groupBy("source", "user_id").agg(F.array_sort(F.collect_list("event_date")).alias("dates"))
    return (per_user.select("source", F.datediff(F.lit(last), F.col("dates")[0]).alias("reach"),
                            F.transform("dates", lambda d: F.datediff(d, F.col("dates")[0])).alias("offsets"))
            .groupBy("source", "reach", "offsets").agg(F.count(F.lit(1)).alias("users")))


def redrawn_rates(patterns: DataFrame, draws: int, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The retention ``rate`` of each ``source`` and ``n_days`` in every ``draw`` in which the cohort is not empty."""
    def draw(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for source, rows in part.groupby("source"):
                active = np.zeros((lookback_days + 1, draws), np.int64)
                cohort = np.zeros_like(active)
                for row in rows.itertuples():
                    times = np.random.Generator(np.random.Philox(row.seed % 2**64)).poisson(row.users, draws)
                    offsets = np.bincount(row.offsets, minlength=lookback_days + 1)
                    for n in np.flatnonzero(offsets):
                        active[n] += offsets[n] * times
                    cohort[:row.reach + 1] += offsets[0] * times
                n, at = np.indices(active.shape).reshape(2, -1)
                yield pd.DataFrame({"source": source, "n_days": n, "draw": at, "active": active.ravel(), "cohort": cohort.ravel()})

    seeded = patterns.withColumn("seed", F.xxhash64("source", "reach", "offsets"))
    return (seeded.mapInPandas(draw, "source string, n_days int, draw int, active bigint, cohort bigint")
            .groupBy("source", "n_days", "draw").agg(F.sum("active").alias("active"), F.sum("cohort").alias("cohort"))
            .where("cohort > 0").select("source", "n_days", "draw", (F.col("active") / F.col("cohort")).alias("rate")))


def retention_bounds(activity: DataFrame, as_of: DateLike, draws: int = 2_000) -> DataFrame:
    """The retention curve per channel with the range that holds 95% of its redrawn values."""
    curve = retention_curve(cohort_retention(activity, as_of), as_of)
    range_ = (redrawn_rates(day_patterns(activity, as_of), draws).groupBy("source", "n_days")
              .agg(F.percentile("rate", F.array(F.lit(0.025), F.lit(0.975))).alias("bounds")))
    return (gathered(curve.join(range_, ["source", "n_days"], "left"))
            .select("source", "n_days", "users", "cohort_size", "rr",
                    F.coalesce(F.col("bounds")[0], "rr").alias("low"), F.coalesce(F.col("bounds")[1], "rr").alias("high"))
            .transform(sorted_small("source", "n_days")))
