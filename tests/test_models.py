"""Models: held-out accuracy for churn, brute-force checks for segments and the forecast."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.models.churn import train_churn_model
from feedlens.models.forecast import weekly_actions_forecast, weekly_history
from feedlens.plans import jobs
from feedlens.sources.activity import load_activity


@pytest.fixture(scope="module")
def activity(spark, data_root):
    return load_activity(spark, f"{data_root}/sf0.01")


def test_churn_beats_chance_on_held_out_week(activity):
    fitted, _ = train_churn_model(activity, jobs.DEFAULT_REPORT_DATE)
    assert fitted.holdout_auc is not None and fitted.holdout_auc > 0.65


def test_churn_scores_every_user_of_last_week(spark, data_root, activity):
    scores = jobs.churn_model_job(spark, f"{data_root}/sf0.01")
    active = (activity.where((F.col("user_id") != 0) & (F.col("event_date") >= F.lit("2025-04-14"))
                             & (F.col("event_date") < F.lit("2025-04-21")))
              .select("user_id").distinct())
    assert scores.count() == active.count()
    assert scores.join(active, "user_id", "left_anti").count() == 0
    bad = scores.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1))
    assert bad.count() == 0


def test_forecast_matches_least_squares(activity):
    as_of = jobs.DEFAULT_REPORT_DATE
    history = weekly_history(activity, as_of).collect()
    got = {r.series: r for r in weekly_actions_forecast(activity, as_of).collect()}
    for series in ("actions", "posts"):
        pts = sorted((r.event_week, r.value) for r in history if r.series == series)
        target = got[series].forecast_week
        x = np.array([(w - target).days / 7 for w, _ in pts])
        y = np.array([v for _, v in pts])
        slope, intercept = np.polyfit(x, y, 1)
        assert abs(got[series].forecast - max(intercept, 0.0)) < 1e-6 * max(1.0, abs(intercept))
        assert got[series].weeks_used == len(pts)
