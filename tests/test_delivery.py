"""Delivered CSV files with headers of their own: reordered, incomplete and refused ones in one folder."""

import gzip
import os
import tempfile

import pytest
from pyspark.sql import types as T

from faultcast.plans.delivery import label_delivered, load_daily_files, profile_files, read_delivered
from faultcast.spec import PanelSpec

SMALL = PanelSpec(raw_metrics=("heat",), normalized_metrics=("load",), model_metric_order=("heat", "load"))

# Made up for the test: the same reading in two column orders, a quoted comma, a missing metric, and no serial.
FILES = {
    "2021-07-01.csv": 'manufacturer,model,serial_number,dt,heat,load,collected_at,file_day,note\nA,1,disk_1,20210701,0.1,7,2021-07-01 02:30:00,2021-07-01,"a,b"\n',
    "2021-07-02.csv": "file_day,collected_at,load,heat,dt,serial_number,model,manufacturer\n2021-07-02,2021-07-02 02:30:00,8,NaN,20210702,disk_1,1,A\n",
    "2021-07-03.csv.gz": "manufacturer,model,serial_number,dt,load,collected_at,file_day\nA,1,disk_2,20210703,\\N,2021-07-03 02:30:00,2021-07-03\n",
    "2021-07-04.csv": "manufacturer,model,dt,heat,load,collected_at,file_day\nA,1,20210704,1,2,2021-07-04 02:30:00,2021-07-04\n",
}


@pytest.fixture
def folder():
    path = tempfile.mkdtemp(prefix="landing-")
    for name, text in FILES.items():
        with (gzip.open if name.endswith("gz") else open)(os.path.join(path, name), "wt") as f:
            f.write(text)
    return path


def test_files_of_one_folder_are_read_by_their_own_headers(spark, folder):
    store = tempfile.mkdtemp(prefix="loaded-") + "/table"
    for _ in range(2):
        delivery = load_daily_files(spark, folder, store, spec=SMALL)
    rows = {r.source_file: (r.serial_number, r.heat, r.load, r.collected_at.hour) for r in delivery.rows.collect()}
    assert delivery.rows.count() == 3 and rows["2021-07-01.csv"] == ("disk_1", 0.1, 7.0, 2)
    assert rows["2021-07-02.csv"][2] == 8.0 and rows["2021-07-03.csv.gz"] == ("disk_2", None, None, 2)
    assert {f.rsplit("/")[-1]: c for f, c in delivery.refused.items()} == {"2021-07-04.csv": ["serial_number"]}
    profile = {(r.source_file[:10], r.column_name): tuple(r)[2:] for r in profile_files(delivery, SMALL.metrics).collect()}
    assert profile == {
        ("2021-07-01", "heat"): ("read", 1, 1, 0.1, 0.1), ("2021-07-01", "load"): ("read", 1, 1, 7.0, 7.0),
        ("2021-07-02", "heat"): ("read", 1, 0, None, None), ("2021-07-02", "load"): ("read", 1, 1, 8.0, 8.0),
        ("2021-07-03", "heat"): ("lacking", 1, 0, None, None), ("2021-07-03", "load"): ("read", 1, 0, None, None),
        ("2021-07-04", "heat"): ("refused", 0, 0, None, None), ("2021-07-04", "load"): ("refused", 0, 0, None, None),
    }


def test_a_needed_column_that_is_lacking_is_named_with_its_file(spark, folder):
    with pytest.raises(ValueError, match="2021-07-03.csv.gz lacks the columns heat; .*2021-07-04.csv lacks the columns serial_number"):
        label_delivered(spark, [folder], [], [], "unused", SMALL)
    empty = read_delivered(spark, [tempfile.mkdtemp(prefix="landing-")], T.StructType([T.StructField("a", T.LongType())]))
    assert empty.rows.count() == 0 and not empty.refused
