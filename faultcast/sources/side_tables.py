"""Side tables: fault records, the first-seen registry, the holiday calendar and the model manifest."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.functions.columns import parse_day
from faultcast.spec import DISK, PanelSpec


def parsed_faults(faults: DataFrame, spec: PanelSpec = DISK) -> DataFrame:
    """Fault records with ``fault_time`` parsed as a date; rows whose day does not parse are dropped."""
    return (
        faults.withColumn("fault_time", parse_day(F.col("fault_time").cast("string"), spec.fault_day_format))
        .where(F.col("fault_time").isNotNull())
    )


def registry_by_key(registry: DataFrame, spec: PanelSpec = DISK) -> DataFrame:
    """One registry row per key (the earliest ``dt_first`` if a key was stored twice)."""
    return registry.groupBy(*spec.key).agg(F.min("dt_first").alias("dt_first"))


def calendar_days(holidays: DataFrame, day_col: str = "day") -> list[_dt.date]:
    """The holiday days, sorted: configuration with one row per day, so its size doesn't follow the telemetry."""
    rows = holidays.select(day_col).where(F.col(day_col).isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def calendar_literal(days: list[_dt.date]) -> Column:
    """The calendar as an ``array<date>`` literal, folded into the plan as a constant."""
    if not days:
        return F.array().cast("array<date>")
    return F.array(*[F.lit(d) for d in days])


def manifest_rows(manifest: DataFrame) -> list[dict]:
    """The model manifest as a list of dicts ordered by ``model_idx``."""
    return [r.asDict() for r in manifest.orderBy("model_idx").collect()]


def thresholds_of(manifest: DataFrame) -> dict[int, float]:
    return {int(r["model_idx"]): float(r["threshold"]) for r in manifest_rows(manifest)}


def read_side_csv(spark, paths, schema: str, date_cols: dict[str, str]) -> DataFrame:
    """Read a side table delivered as CSV with a header and parse its date columns.

    ``date_cols`` maps column name to layout (for example ``{"fault_time": "yyyy-MM-dd"}``);
    a value that does not match the layout becomes null instead of failing the job.
    """
    df = spark.read.schema(schema).option("header", True).option("enforceSchema", False).csv(paths)
    return df.withColumns({c: parse_day(F.col(c).cast("string"), fmt) for c, fmt in date_cols.items()})
