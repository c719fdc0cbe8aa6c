"""Column expressions shared by the metrics: dates, profile categories, labels and top-k."""

from feedlens.functions.dates import (
    as_date,
    date_lit,
    iso_weekday,
    midnight,
    monday_of,
    retention_window,
    time_before,
    time_within,
    week_start,
)
from feedlens.functions.labels import (
    day_label,
    grouped_thousands,
    millions_label,
    percent_label,
    rounded_ratio,
)
from feedlens.functions.profile import AGE_BAND_EDGES, age_band, gender_label
from feedlens.functions.topk import top_n, top_n_per_group

__all__ = [
    "AGE_BAND_EDGES", "age_band", "as_date", "date_lit", "day_label", "gender_label",
    "grouped_thousands", "iso_weekday", "midnight", "millions_label", "monday_of",
    "percent_label", "retention_window", "rounded_ratio", "time_before", "time_within",
    "top_n", "top_n_per_group", "week_start",
]
