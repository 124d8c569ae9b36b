"""Classifier trials: tree prefixes against separate fits, options, and labels as known on a given day."""

import datetime as dt
import random
import tempfile

import pytest
from faultcast.operators.faults import faults_known_before, first_fault_per_entity
from faultcast.plans.preparation import label_months
from faultcast.spec import PanelSpec

SMALL = PanelSpec(raw_metrics=("heat",), normalized_metrics=(), model_metric_order=("heat",))


def features(spark, seed, n=1_500):
    """Made-up disks: 90 serials, of which those divisible by 9 tend to fail, as do hot ones."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        serial, heat = rng.randrange(90), rng.gauss(0, 1)
        failing = rng.random() < 0.02 + 0.4 * (heat > 1.2) + 0.3 * (serial % 9 == 0)
        rows.append((rng.choice([1, 2, None]), f"disk_{serial}", heat, heat / 2 if rng.random() < 0.9 else None, 9, 0.5, 3, 4, int(failing)))
    return spark.createDataFrame(rows, "model int, serial_number string, heat double, heat_slope double, days int, month double, "
                                       "days_to_next_holiday int, days_to_last_holiday int, label int")


def pairs_won(scores):
    """The area under the ROC curve by comparing all pairs."""
    pos, neg = ([s for s, label in scores if label == side] for side in (1, 0))
    return sum((p > n) + (p == n) / 2 for p in pos for n in neg) / (len(pos) * len(neg))


def test_later_faults_change_no_training_label(spark):
    day = dt.datetime(2021, 5, 20)
    metrics = {m: 1.0 for m in PanelSpec().metrics}
    raw = spark.createDataFrame([{"manufacturer": "A", "model": 1, "serial_number": s, "dt": "20210520", "collected_at": day, "file_day": day.date(), **metrics}
                                 for s in ("disk_1", "disk_2", "disk_3")])
    columns = "manufacturer string, model int, serial_number string, fault_time string, tag int, src_order long"
    early = [("A", 1, "disk_1", "2021-05-25", 0, 5), ("A", 1, "disk_3", "2021-05-01", 0, 6)]
    late = [("A", 1, "disk_1", "2021-06-02", 0, 1), ("A", 1, "disk_2", "2021-06-01", 0, 2), ("A", 1, "disk_3", "bad day", 0, 3)]

    def labels(rows):
        known = faults_known_before(spark.createDataFrame(rows, columns), dt.date(2021, 6, 1))
        return {r.serial_number: r.label for r in label_months(raw, known, ["202105"]).collect()}

    assert labels(early) == labels(early + late) == {"disk_1": 1, "disk_2": 0}
    assert first_fault_per_entity(spark.createDataFrame(early + late, columns)).count() == 3
