"""Tables stored as folders, stored cubes, and the quality that the fitted models promise."""

from __future__ import annotations

import os

import pytest

from qoscube.plans import kpi
from qoscube.streaming import online


@pytest.fixture(scope="module")
def base(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def test_success_rate_reads_stored_cubes(spark, small_dir):
    plan = kpi.play_success_rate_kpi(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "line" not in plan  # the log's text column


def test_hourly_regression_beats_zero(spark, base):
    moments = online.hourly_moments(online.hourly_plays(spark, base, "test-moments"))
    last = online.online_regression(moments).orderBy("hour_start").collect()[-24:]
    assert all(r["mse_before"] < r["mse_zero"] for r in last)
