"""Jobs that store results can run again, and earlier results stay readable."""

import datetime as dt
import uuid

from faultcast.jobs import preparation, scores
from tests.conftest import data_dir


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_first_result_survives_a_second_run(spark):
    for job in (preparation.validate_telemetry, scores.write_alert_file):
        first = job(spark, data_dir("sf0.001"))
        second = job(spark, data_dir("sf0.001"))
        assert rows(first) == rows(second)
