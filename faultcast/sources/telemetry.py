"""Telemetry scans: validation, the daily grain, and period / trailing-day reads.

Delivered telemetry holds one row per reading as it arrived: resends, repeated
readings of a day, late rows and malformed day text included.  These functions
turn it into *valid rows* (day parsed, NaN metrics made null) and *clean
readings* (one row per entity and day, the latest reading).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultcast.functions.columns import nan_to_null, parse_day, period_of
from faultcast.spec import DISK, PanelSpec

PARSED_DAY = "day"
REASON = "reason"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of an input folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def metric_like_columns(df: DataFrame) -> list[str]:
    """Double columns of a telemetry frame: the model metrics and any extra counters."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def validate(raw: DataFrame, spec: PanelSpec = DISK) -> DataFrame:
    """Every delivered row, with ``day`` parsed and ``reason`` = 'bad_dt' when it does not parse.

    Double columns have NaN turned into null; nothing else changes.  Rows with a
    null reason are exactly the valid rows.
    """
    doubles = metric_like_columns(raw)
    day = parse_day(F.col(spec.raw_day), spec.day_format)
    return (
        raw.withColumns({c: nan_to_null(F.col(c)) for c in doubles})
        .withColumn(PARSED_DAY, day)
        .withColumn(REASON, F.when(F.col(PARSED_DAY).isNull(), F.lit("bad_dt")))
    )


def valid_rows(raw: DataFrame, spec: PanelSpec = DISK) -> DataFrame:
    """Valid rows with the delivered day text replaced by the parsed day (a date)."""
    v = validate(raw, spec).where(F.col(REASON).isNull()).drop(REASON)
    return v.drop(spec.raw_day).withColumnRenamed(PARSED_DAY, spec.day)


def latest_reading(df: DataFrame, group_cols: list[str], keep: list[str], order_col: str) -> DataFrame:
    """One row per group: the values of the row with the greatest ``order_col``.

    Written as one ``max_by`` per column, a hash aggregation with map-side
    partial aggregation: a device that resends hundreds of readings a day is
    reduced before the shuffle, so no task receives all of its rows.  Rows
    that tie on ``order_col`` within a group are copies, so every column is
    taken from the same reading.
    """
    aggs = [F.max_by(F.col(c), F.col(order_col)).alias(c) for c in keep if c != order_col]
    if order_col in keep:
        aggs.append(F.max(F.col(order_col)).alias(order_col))
    return df.groupBy(*group_cols).agg(*aggs).select(*group_cols, *keep)


def clean_readings(valid: DataFrame, spec: PanelSpec = DISK, extra: tuple[str, ...] = ()) -> DataFrame:
    """The daily grain: per entity and day, the reading with the latest collection time.

    Rows that share key and collection time are copies, so the choice is
    deterministic.  Output: key, day, the metrics, collection time, file day and
    any ``extra`` columns of that row.
    """
    keep = list(spec.metrics) + [spec.order_col, spec.file_day] + list(extra)
    return latest_reading(valid, [*spec.key, spec.day], keep, spec.order_col)


def delivered_between(raw: DataFrame, first: _dt.date, last: _dt.date, spec: PanelSpec = DISK) -> DataFrame:
    """Delivered rows whose day text lies between two days, which the scan can check before anything is parsed.

    ``yyyyMMdd`` text sorts like its days, so no valid row of the span is lost.
    """
    text = F.col(spec.raw_day)
    return raw.where((text >= f"{first:%Y%m%d}") & (text <= f"{last:%Y%m%d}"))


def delivered_in(raw: DataFrame, periods, spec: PanelSpec = DISK) -> DataFrame:
    """Delivered rows from the first to the last of the given ``yyyyMM`` months."""
    return raw.where((F.col(spec.raw_day) >= f"{min(periods)}01") & (F.col(spec.raw_day) <= f"{max(periods)}31")) if periods else raw.limit(0)


def scan_periods(valid: DataFrame, periods, spec: PanelSpec = DISK) -> DataFrame:
    """Valid rows whose day falls in the given ``yyyyMM`` months, with a ``period`` column.

    Give it rows of :func:`delivered_in`, whose filter reaches the files.
    """
    cond = None
    for p in sorted(set(periods)):
        start = _dt.date(int(p[:4]), int(p[4:6]), 1)
        end = _dt.date(start.year + (start.month == 12), start.month % 12 + 1, 1)
        c = (F.col(spec.day) >= F.lit(start)) & (F.col(spec.day) < F.lit(end))
        cond = c if cond is None else (cond | c)
    if cond is None:
        cond = F.lit(False)
    return valid.where(cond).withColumn("period", period_of(F.col(spec.day)))


def scan_trailing_days(valid: DataFrame, day: _dt.date, lookback: int = 4, spec: PanelSpec = DISK) -> DataFrame:
    """Rows delivered in the files of ``day - lookback`` .. ``day``; a missing file adds nothing."""
    lo = day - _dt.timedelta(days=lookback)
    return valid.where(F.col(spec.file_day).between(F.lit(lo), F.lit(day)))


def telemetry_csv_schema(spec: PanelSpec = DISK, extra_doubles: tuple[str, ...] = ()) -> T.StructType:
    """Explicit schema of a delivered telemetry CSV (header required)."""
    fields = [
        T.StructField(spec.key[0], T.StringType()),
        T.StructField(spec.key[1], T.IntegerType()),
        T.StructField(spec.key[2], T.StringType()),
        T.StructField(spec.raw_day, T.StringType()),
    ]
    fields += [T.StructField(m, T.DoubleType()) for m in spec.metrics + tuple(extra_doubles)]
    return T.StructType(fields)


def read_telemetry_csv(spark: SparkSession, paths, schema: T.StructType) -> DataFrame:
    """Read delivered CSV files with a header.

    The schema is applied by name check: ``enforceSchema=False`` makes Spark
    compare the header with the schema and fail on a reordered file instead of
    silently swapping columns.  Files of different layouts are read separately
    and stacked with :func:`union_by_name`.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(paths)
    )


def union_by_name(frames) -> DataFrame:
    """UNION ALL aligned by column name; a column absent from one frame is null there."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
