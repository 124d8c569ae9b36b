"""Fault records: one fault per device, tag groups, and the fault fan-out join."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.functions.columns import parse_day
from faultcast.sources.side_tables import parsed_faults
from faultcast.spec import DISK, PanelSpec


def first_fault_per_entity(faults: DataFrame, spec: PanelSpec = DISK, order_col: str = "src_order") -> DataFrame:
    """One fault per key: the record that comes first in ``order_col`` (file order).

    The first record need not be the earliest day; later records, even with
    earlier days, are ignored.  ``min_by`` is a partial aggregation, so the
    shuffle carries one row per key and map task.
    """
    f = parsed_faults(faults, spec)
    packed = F.struct("fault_time", "tag", order_col)
    return (
        f.groupBy(*spec.key)
        .agg(F.min_by(packed, F.col(order_col)).alias("_f"))
        .select(*spec.key, "_f.fault_time", "_f.tag", f"_f.{order_col}")
    )


def faults_known_before(faults: DataFrame, day: _dt.date, spec: PanelSpec = DISK) -> DataFrame:
    """The fault records of days before ``day``: what labels could be made from on that day."""
    return faults.where(parse_day(F.col("fault_time").cast("string"), spec.fault_day_format) < F.lit(day))


def earliest_fault_per_entity(faults: DataFrame, spec: PanelSpec = DISK, order_col: str = "src_order") -> DataFrame:
    """One fault per key: the earliest fault day, ties broken by ``order_col``; plus the record count."""
    f = parsed_faults(faults, spec)
    packed = F.struct("fault_time", order_col, "tag")
    return (
        f.groupBy(*spec.key)
        .agg(F.min(packed).alias("_f"), F.count(F.lit(1)).alias("n_faults"))
        .select(*spec.key, "_f.fault_time", "_f.tag", f"_f.{order_col}", "n_faults")
    )


def fault_tag_groups(faults: DataFrame, spec: PanelSpec = DISK, order_col: str = "src_order",
                     group_key: tuple[str, ...] = ("serial_number", "model")) -> DataFrame:
    """Per (serial, model, fault day), the non-null tags joined by '|' in file order.

    The group leaves out the manufacturer on purpose: two makers' devices with
    the same serial and model share a group.  Repeats are kept; an all-null
    group gives a null tag.
    """
    f = parsed_faults(faults, spec).withColumnRenamed("fault_time", "fault_time_1")
    return (
        f.groupBy(*group_key, "fault_time_1")
        .agg(F.expr(f"listagg(cast(tag as string), '|') within group (order by {order_col})").alias("tag"))
    )


def attach_fault_tags(readings: DataFrame, groups: DataFrame,
                      group_key: tuple[str, ...] = ("serial_number", "model")) -> DataFrame:
    """Left join of readings to every tag group of their serial and model.

    A reading that matches k groups yields k rows; one without a match yields
    one row with nulls.  Kept apart from the feature pipeline because of this
    fan-out.
    """
    return readings.join(groups, list(group_key), "left")


def attach_fault(readings: DataFrame, first_faults: DataFrame, spec: PanelSpec = DISK) -> DataFrame:
    """Left join of readings to the one fault of their key (``fault_time``, null without fault)."""
    return readings.join(first_faults.select(*spec.key, "fault_time"), list(spec.key), "left")


def attach_last_seen(readings: DataFrame, last_seen: DataFrame, spec: PanelSpec = DISK) -> DataFrame:
    """Left join adding ``dt_last``, the last reporting day of faulted devices (null for the others)."""
    return readings.join(last_seen.select(*spec.key, "dt_last"), list(spec.key), "left")
