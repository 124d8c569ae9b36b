"""Edge cases on small rows built here: gaps, boundaries, ties, file order and replays."""

import datetime as dt
import math

from pyspark.sql import functions as F

from faultcast.functions.columns import entity_id, log1p_or_null, parse_day, serial_int
from faultcast.operators.faults import attach_fault, attach_fault_tags, fault_tag_groups, first_fault_per_entity
from faultcast.operators.features import add_calendar_features, add_slopes, attach_age, calendar_lag_values
from faultcast.operators.labels import downsample_negatives, drop_after_fault, label_days
from faultcast.operators.registry import new_entities_over_span, registry_after
from faultcast.operators.voting import apply_thresholds, majority, vote_alerts
from faultcast.sources.side_tables import calendar_literal
from faultcast.sources.telemetry import clean_readings, valid_rows
from faultcast.spec import PanelSpec

D = dt.date
ONE = PanelSpec(raw_metrics=(), normalized_metrics=("v",), model_metric_order=("v",))


def test_label_boundaries(spark):
    rows = [("A", 1, "disk_1", D(2018, 5, 15), D(2018, 6, 15)), ("A", 1, "disk_1", D(2018, 5, 16), D(2018, 6, 15)),
            ("A", 1, "disk_1", D(2018, 6, 15), D(2018, 6, 15)), ("A", 1, "disk_1", D(2018, 6, 16), D(2018, 6, 15)),
            ("A", 1, "disk_2", D(2018, 6, 16), None)]
    df = spark.createDataFrame(rows, "manufacturer string, model int, serial_number string, dt date, fault_time date")
    labelled = label_days(df)
    got = {(r.serial_number, r.dt): (r.label, r.days_to_fault) for r in labelled.collect()}
    assert got[("disk_1", D(2018, 5, 15))] == (0, 31)
    assert got[("disk_1", D(2018, 5, 16))] == (1, 30)
    assert got[("disk_1", D(2018, 6, 15))] == (1, 0)
    assert got[("disk_1", D(2018, 6, 16))] == (0, -1)
    assert got[("disk_2", D(2018, 6, 16))] == (0, None)
    kept = {(r.serial_number, r.dt) for r in drop_after_fault(labelled).collect()}
    assert ("disk_1", D(2018, 6, 16)) not in kept and ("disk_2", D(2018, 6, 16)) in kept and len(kept) == 4


def test_slope_does_not_bridge_a_missing_day(spark):
    values = {1: 10.0, 2: 13.0, 3: 19.0, 4: 28.0, 6: 40.0, 7: 41.0, 8: 45.0, 9: 54.0}
    rows = [("A", 1, "disk_1", D(2018, 5, d), v) for d, v in values.items()]
    df = spark.createDataFrame(rows, "manufacturer string, model int, serial_number string, dt date, v double")
    got = {r.dt.day: r.v_slope for r in add_slopes(df, ONE).collect()}
    assert got == {1: None, 2: None, 3: None, 4: 14.0, 6: None, 7: None, 8: None, 9: 12.0}


def test_slope_is_null_when_a_lagged_value_is_null(spark):
    rows = [("A", 1, "d", D(2021, 5, 1), 1.0), ("A", 1, "d", D(2021, 5, 2), None), ("A", 1, "d", D(2021, 5, 3), 3.0),
            ("A", 1, "d", D(2021, 5, 4), 4.0)]
    df = spark.createDataFrame(rows, "manufacturer string, model int, serial_number string, dt date, v double")
    assert {r.dt.day: r.v_slope for r in add_slopes(df, ONE).collect()}[4] is None


def test_calendar_lag_values_are_exact_days(spark):
    rows = [("A", 1, "d", D(2021, 5, 1), 1.0), ("A", 1, "d", D(2021, 5, 3), 3.0)]
    df = spark.createDataFrame(rows, "manufacturer string, model int, serial_number string, dt date, v double")
    got = {(r.dt.day, r.lag): r.prior_value for r in calendar_lag_values(df, "v", ONE).collect()}
    assert got[(3, 1)] is None and got[(3, 2)] == 1.0 and got[(3, 3)] is None


def test_calendar_features_strict_neighbours(spark):
    cal = calendar_literal([D(2021, 4, 9), D(2021, 4, 12), D(2021, 5, 6)])
    df = spark.createDataFrame([(D(2021, 4, 10),), (D(2021, 4, 12),), (D(2021, 5, 7),), (D(2021, 4, 1),)], "dt date")
    got = {r.dt: r for r in add_calendar_features(df, cal).collect()}
    a = got[D(2021, 4, 10)]
    assert (a.days_to_next_holiday, a.days_to_last_holiday) == (2, 1) and abs(a.day_position - 1 / 3) < 1e-12
    b = got[D(2021, 4, 12)]
    assert (b.days_to_next_holiday, b.days_to_last_holiday) == (24, 3)
    assert got[D(2021, 5, 7)].days_to_next_holiday is None and got[D(2021, 5, 7)].day_position is None
    assert got[D(2021, 4, 1)].days_to_last_holiday is None
    assert abs(a.month - math.cos(4 * math.pi / 6)) < 1e-12


def _faults(spark):
    # made-up fault records in file order, with a null tag
    rows = [("A", 1, "disk_1", "2018-06-20", 3, 1), ("A", 1, "disk_1", "2018-06-15", 1, 2),
            ("A", 1, "disk_1", "2018-06-20", 0, 3), ("B", 1, "disk_1", "2018-06-20", None, 4)]
    return spark.createDataFrame(rows, "manufacturer string, model int, serial_number string, fault_time string, "
                                       "tag int, src_order bigint")


def test_first_fault_is_file_order_not_earliest(spark):
    got = {(r.manufacturer): (r.fault_time, r.tag) for r in first_fault_per_entity(_faults(spark)).collect()}
    assert got["A"] == (D(2018, 6, 20), 3)
    assert got["B"] == (D(2018, 6, 20), None)


def test_tag_groups_keep_file_order_and_fan_out(spark):
    groups = fault_tag_groups(_faults(spark))
    got = {r.fault_time_1: r.tag for r in groups.collect()}
    assert got == {D(2018, 6, 20): "3|0", D(2018, 6, 15): "1"}
    readings = spark.createDataFrame([("A", 1, "disk_1", D(2018, 6, 1)), ("A", 2, "disk_1", D(2018, 6, 1))],
                                     "manufacturer string, model int, serial_number string, dt date")
    out = attach_fault_tags(readings, groups)
    assert out.where("model = 1").count() == 2 and out.where("model = 2 and tag is null").count() == 1


def test_registry_is_insert_only_and_idempotent(spark):
    registry = spark.createDataFrame([("A", 1, "disk_1", D(2018, 8, 19))],
                                     "manufacturer string, model int, serial_number string, dt_first date")
    batch = spark.createDataFrame(
        [("A", 1, "disk_1", D(2018, 8, 17), D(2018, 8, 17)), ("A", 1, "disk_2", D(2018, 8, 18), D(2018, 8, 18)),
         ("A", 1, "disk_2", D(2018, 8, 20), D(2018, 8, 20))],
        "manufacturer string, model int, serial_number string, dt date, file_day date")
    added = new_entities_over_span(batch, registry, D(2018, 8, 17), D(2018, 8, 20), 4)
    assert [(r.serial_number, r.dt_first, r.registered_on) for r in added.collect()] == [
        ("disk_2", D(2018, 8, 18), D(2018, 8, 18))]
    full = registry_after(registry, added)
    assert new_entities_over_span(batch, full, D(2018, 8, 17), D(2018, 8, 20), 4).count() == 0
    aged = {r.serial_number + str(r.dt): r.days for r in attach_age(batch, full).collect()}
    assert aged["disk_12018-08-17"] == -2


def test_registry_day_by_day_equals_one_pass(spark):
    rows = [("A", 1, f"disk_{i}", D(2021, 7, 1) + dt.timedelta(days=(i * 3) % 9 - 2),
             D(2021, 7, 1) + dt.timedelta(days=(i * 3) % 9 + (i % 3))) for i in range(30)]
    batch = spark.createDataFrame(rows, "manufacturer string, model int, serial_number string, dt date, file_day date")
    registry = spark.createDataFrame([("A", 1, "disk_0", D(2020, 1, 1))],
                                     "manufacturer string, model int, serial_number string, dt_first date")
    once = {tuple(r) for r in new_entities_over_span(batch, registry, D(2021, 7, 1), D(2021, 7, 12), 4).collect()}
    known, stepwise = [tuple(r) for r in registry.collect()], set()
    for k in range(12):
        day = D(2021, 7, 1) + dt.timedelta(days=k)
        state = spark.createDataFrame(known, registry.schema)
        added = [tuple(r) for r in new_entities_over_span(batch, state, day, day, 4).collect()]
        stepwise |= set(added)
        known += [r[:4] for r in added]
    assert once == stepwise


def test_threshold_equality_flags_and_majority(spark):
    df = spark.createDataFrame([("A", 1, "d", D(2021, 7, 1), 0.0076), ("A", 1, "e", D(2021, 7, 1), 0.0077),
                                ("A", 1, "f", D(2021, 7, 1), None)],
                               "manufacturer string, model int, serial_number string, dt date, p_0 double")
    got = {r.serial_number: r.detected_0 for r in apply_thresholds(df, {0: 0.0077}).collect()}
    assert got == {"d": 0, "e": 1, "f": 0}
    assert vote_alerts(df, {0: 0.0077}).count() == 1
    flags = [bool(spark.range(1).select(majority(F.lit(v), n)).first()[0]) for v, n in [(7, 14), (8, 14), (1, 1), (1, 2)]]
    assert flags == [False, True, True, False]


def test_scalar_functions(spark):
    # made-up rows for the test, including deliberately malformed day text and serials
    df = spark.createDataFrame([("A", 1, "disk_007", "20210507", 0.0), ("A", 1, "disk_x", "2021-05-07", math.e - 1),
                                ("A", 1, "disk_", "", None), ("A", 1, "x", "20210230", -1.0),
                                ("A", 1, "disk_9", "2021057", float("nan"))],
                               "manufacturer string, model int, serial_number string, dt string, x double")
    got = df.select(entity_id("manufacturer", "model", "serial_number").alias("id"),
                    serial_int(F.col("serial_number")).alias("s"), parse_day(F.col("dt")).alias("d"),
                    log1p_or_null(F.col("x")).alias("l")).collect()
    assert got[0].id == "A_1_disk_007" and got[0].s == 7 and got[0].d == D(2021, 5, 7) and got[0].l == 0.0
    assert got[1].s is None and got[1].d is None and abs(got[1].l - 1.0) < 1e-12
    assert got[2].s is None and got[2].d is None and got[2].l is None
    assert got[3].d is None and got[3].l is None
    assert got[4].d is None and got[4].l is None and got[4].s == 9


def _raw_rows(spark, rows):
    schema = ("manufacturer string, model int, serial_number string, dt string, v double, "
              "collected_at timestamp_ntz, file_day date")
    return spark.createDataFrame(rows, schema)


def test_daily_grain_keeps_latest_reading(spark):
    t = dt.datetime
    # made-up readings: a resend, an exact copy, a malformed day and a NaN value
    raw = _raw_rows(spark, [
        ("A", 1, "d", "20210501", 1.0, t(2021, 5, 1, 1), D(2021, 5, 1)),
        ("A", 1, "d", "20210501", 2.0, t(2021, 5, 1, 5), D(2021, 5, 2)),
        ("A", 1, "d", "20210501", 2.0, t(2021, 5, 1, 5), D(2021, 5, 2)),
        ("A", 1, "d", "bad", 9.0, t(2021, 5, 1, 9), D(2021, 5, 2)),
        ("A", 1, "d", "20210502", float("nan"), t(2021, 5, 2, 1), D(2021, 5, 2)),
    ])
    spec = PanelSpec(raw_metrics=(), normalized_metrics=("v",), model_metric_order=("v",))
    clean = {r.dt: r.v for r in clean_readings(valid_rows(raw, spec), spec).collect()}
    assert clean == {D(2021, 5, 1): 2.0, D(2021, 5, 2): None}


def test_downsampling_is_repeatable_and_keeps_positives(spark):
    rows = [("A", 1, f"d{i % 50}", D(2021, 4, 1) + dt.timedelta(days=i % 40), 1 if i % 97 == 0 else 0)
            for i in range(2000)]
    df = spark.createDataFrame(rows, "manufacturer string, model int, serial_number string, dt date, label int")
    a = {tuple(r) for r in downsample_negatives(df, 0.1).collect()}
    b = {tuple(r) for r in downsample_negatives(df.repartition(7), 0.1).collect()}
    assert a == b
    assert all(r[4] == 1 for r in df.where("label = 1").collect() if tuple(r) in a)
    assert df.where("label = 1").count() == sum(1 for r in a if r[4] == 1)


def test_attach_fault_left_join_keeps_unfaulted(spark):
    readings = spark.createDataFrame([("A", 1, "disk_1", D(2018, 6, 1)), ("A", 1, "disk_9", D(2018, 6, 1))],
                                     "manufacturer string, model int, serial_number string, dt date")
    out = attach_fault(readings, first_fault_per_entity(_faults(spark)))
    assert {r.serial_number: r.fault_time for r in out.collect()} == {"disk_1": D(2018, 6, 20), "disk_9": None}
