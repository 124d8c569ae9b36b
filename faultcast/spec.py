"""Panel specification: which columns are the entity key, the day and the metrics.

Every operator in the package is written against a ``PanelSpec`` rather than
hard-coded column names, so the same jobs run on any daily panel that has an
entity key, a reading day and numeric metrics.  ``DISK`` is the preset for
hard-disk SMART telemetry.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# Raw SMART counters of the disk preset, in attribute-number order.  They are
# heavy tailed, so features use ln(1 + x) of them.
DISK_RAW_METRICS = (
    "smart_1raw", "smart_5raw", "smart_7raw", "smart_9raw", "smart_184raw",
    "smart_187raw", "smart_188raw", "smart_189raw", "smart_192raw", "smart_193raw",
    "smart_194raw", "smart_198raw", "smart_199raw", "smart_240raw", "smart_241raw",
    "smart_242raw",
)

# Vendor-normalized SMART values of the disk preset, in attribute-number order.
DISK_NORMALIZED_METRICS = (
    "smart_1_normalized", "smart_3_normalized", "smart_7_normalized", "smart_10_normalized",
    "smart_187_normalized", "smart_188_normalized", "smart_189_normalized",
    "smart_195_normalized",
)

# The same 24 metrics in the order the classifier's input vector uses (sorted as text).
DISK_MODEL_METRIC_ORDER = (
    "smart_10_normalized", "smart_184raw", "smart_187_normalized", "smart_187raw",
    "smart_188_normalized", "smart_188raw", "smart_189_normalized", "smart_189raw",
    "smart_192raw", "smart_193raw", "smart_194raw", "smart_195_normalized",
    "smart_198raw", "smart_199raw", "smart_1_normalized", "smart_1raw",
    "smart_240raw", "smart_241raw", "smart_242raw", "smart_3_normalized",
    "smart_5raw", "smart_7_normalized", "smart_7raw", "smart_9raw",
)

# Attributes that the disks report both raw and normalized.
DISK_DUAL_ATTRIBUTES = (1, 7, 187, 188, 189)


@dataclass(frozen=True)
class PanelSpec:
    """Column roles and constants of a daily panel.

    key           entity key columns, compared exactly as stored
    day           name of the parsed reading day (DateType)
    raw_day       name of the delivered day text, parsed with ``day_format``
    raw_metrics   metrics that features log-transform
    normalized_metrics  metrics that features keep as they are
    lags          calendar lags of the trend feature, in days
    horizon       a reading is positive when the fault is 0..horizon days ahead
    """

    key: tuple[str, ...] = ("manufacturer", "model", "serial_number")
    day: str = "dt"
    raw_day: str = "dt"
    day_format: str = "yyyyMMdd"
    order_col: str = "collected_at"
    file_day: str = "file_day"
    raw_metrics: tuple[str, ...] = DISK_RAW_METRICS
    normalized_metrics: tuple[str, ...] = DISK_NORMALIZED_METRICS
    model_metric_order: tuple[str, ...] = DISK_MODEL_METRIC_ORDER
    lags: tuple[int, ...] = (1, 2, 3)
    horizon: int = 30
    category_col: str = "model"
    fault_day_format: str = "yyyy-MM-dd"

    @property
    def metrics(self) -> tuple[str, ...]:
        return self.raw_metrics + self.normalized_metrics

    @property
    def slope_cols(self) -> tuple[str, ...]:
        return tuple(f"{m}_slope" for m in self.metrics)

    @property
    def calendar_cols(self) -> tuple[str, ...]:
        return ("days", "month", "days_to_next_holiday", "days_to_last_holiday")

    @property
    def model_inputs(self) -> tuple[str, ...]:
        """Classifier inputs in vector order: category, metrics, slopes, age and calendar."""
        return (
            (self.category_col,)
            + self.model_metric_order
            + tuple(f"{m}_slope" for m in self.model_metric_order)
            + self.calendar_cols
        )


DISK = PanelSpec()


@dataclass(frozen=True)
class DiskSchedule:
    """Dates of the disk preset's training windows and scoring span."""

    label_months: tuple[str, ...] = ("202103", "202104", "202105", "202106")
    windows: tuple[tuple[str, ...], ...] = (("202104", "202105"), ("202105", "202106"))
    score_start: _dt.date = _dt.date(2021, 7, 1)
    score_end: _dt.date = _dt.date(2021, 8, 11)
    lookback_days: int = 4
    seed: int = 2019


SCHEDULE = DiskSchedule()
