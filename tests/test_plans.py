"""Plan shape: trends use one window pass, filters reach the scan, values are listed once, nothing runs in a Python worker."""

import re

import pytest

from faultcast.jobs import features, monitoring, preparation
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_slopes_use_one_window_and_no_python(spark):
    plan = plan_text(features.metric_slopes(spark, data_dir("sf0.001")))
    assert plan.count("Window [") + plan.count("Window(") >= 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    windows = [line for line in plan.splitlines() if line.strip().startswith(("Window ", "+- Window ", ":- Window "))
               or " Window [" in line]
    assert len(windows) == 1, plan


def test_trailing_scan_pushes_file_day(spark):
    df = preparation.trailing_window_rows(spark, data_dir("sf0.001"))
    plan = plan_text(df)
    assert "PushedFilters" in plan and "file_day" in plan.split("PushedFilters")[1][:400]


def test_training_features_need_no_python(spark):
    plan = plan_text(features.build_training_features(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_monthly_scans_push_a_range_of_day_text(spark):
    for job in (preparation.scan_months, features.build_training_features):
        pushed = [part[:300] for part in plan_text(job(spark, data_dir("sf0.001"))).split("PushedFilters")[1:]]
        assert any("GreaterThanOrEqual(dt,202104" in p or "GreaterThanOrEqual(dt,202105" in p for p in pushed), pushed


@pytest.fixture
def fixed_plans(spark):
    """Plans that show before the run which shuffles are used twice."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", before)


@pytest.mark.parametrize("job", [monitoring.screen_features, monitoring.warning_horizon, monitoring.metric_drift])
def test_values_are_listed_once_and_no_task_gets_a_whole_metric(spark, fixed_plans, job):
    plan = plan_text(job(spark, data_dir("sf0.001")))
    assert len(re.findall(r"Generate explode\(array\((?:named_)?struct", plan)) == 1
    assert "SortMergeJoin [_group" not in plan
