"""faultcast: device-failure prediction from daily telemetry, built on Spark.

Labels device-days by their distance to a fault, derives trend, age and calendar
features that stay correct across missing days, keeps a registry of first-seen
devices, trains an ensemble of boosted-tree classifiers with Spark MLlib, and
votes their flags into daily alerts, as a batch backfill or as a stream.
"""

from faultcast.spec import DISK, SCHEDULE, PanelSpec

__all__ = ["DISK", "SCHEDULE", "PanelSpec"]
