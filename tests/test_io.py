"""Sources and sinks: CSV telemetry with a header check, side-table CSV, and the alert file round trip."""

import datetime as dt
import os
import tempfile

import pytest

from faultcast.sources.side_tables import read_side_csv
from faultcast.sources.telemetry import read_telemetry_csv, telemetry_csv_schema, union_by_name
from faultcast.spec import PanelSpec

SPEC = PanelSpec(raw_metrics=("smart_5raw",), normalized_metrics=("smart_1_normalized",),
                 model_metric_order=("smart_1_normalized", "smart_5raw"))


def _write(path, text):
    with open(path, "w") as f:
        f.write(text)


def test_telemetry_csv_reads_by_header_and_rejects_reordered_files(spark):
    d = tempfile.mkdtemp(prefix="csv-", dir=tempfile.gettempdir())
    # made-up files for the test: one well-formed, one with two columns deliberately swapped
    _write(os.path.join(d, "good.csv"),
           "manufacturer,model,serial_number,dt,smart_5raw,smart_1_normalized\nA,1,disk_1,20210501,3,100\n")
    df = read_telemetry_csv(spark, os.path.join(d, "good.csv"), telemetry_csv_schema(SPEC))
    assert [tuple(r) for r in df.collect()] == [("A", 1, "disk_1", "20210501", 3.0, 100.0)]
    _write(os.path.join(d, "swapped.csv"),
           "manufacturer,model,serial_number,dt,smart_1_normalized,smart_5raw\nA,1,disk_1,20210501,100,3\n")
    with pytest.raises(Exception):
        read_telemetry_csv(spark, os.path.join(d, "swapped.csv"), telemetry_csv_schema(SPEC)).collect()


def test_union_by_name_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, 2.0)], "model int, x double")
    b = spark.createDataFrame([(3,)], "model int")
    assert sorted(tuple(r) for r in union_by_name([a, b]).collect()) == [(1, 2.0), (3, None)]


def test_side_csv_parses_dates(spark):
    d = tempfile.mkdtemp(prefix="csv-", dir=tempfile.gettempdir())
    # made-up fault file for the test; the second date is deliberately in another layout
    _write(os.path.join(d, "faults.csv"),
           "manufacturer,model,serial_number,fault_time,tag\nA,1,disk_1,2021-05-07,2\nA,1,disk_2,07/05/2021,1\n")
    df = read_side_csv(spark, os.path.join(d, "faults.csv"),
                       "manufacturer string, model int, serial_number string, fault_time string, tag int",
                       {"fault_time": "yyyy-MM-dd"})
    got = {r.serial_number: r.fault_time for r in df.collect()}
    assert got == {"disk_1": dt.date(2021, 5, 7), "disk_2": None}
