"""Per device-day features: logs, calendar-exact trends, age and calendar position.

The trend of a metric compares today's value with the values exactly one, two
and three *calendar* days earlier.  It is written as range frames over the day
number, so a missing day yields null instead of silently reaching back to an
older reading the way a row-based ``lag`` would.  All frames share one
partitioning and ordering, so the plan has a single Exchange, Sort and Window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultcast.functions.columns import (
    days_since_last,
    days_to_next,
    iso_weekday,
    log1p_or_null,
    month_cosine,
    position_between,
)
from faultcast.spec import DISK, PanelSpec

DAY_NUMBER = "_day_number"


def log_raw_metrics(df: DataFrame, spec: PanelSpec = DISK) -> DataFrame:
    """Replace each raw counter with ln(1 + x) (null at or below -1)."""
    return df.withColumns({c: log1p_or_null(F.col(c)) for c in spec.raw_metrics})


def _day_window(spec: PanelSpec, partition_cols: tuple[str, ...]):
    return Window.partitionBy(*partition_cols, *spec.key).orderBy(F.col(DAY_NUMBER))


def value_days_before(col: str, n: int, window) -> Column:
    """Value of ``col`` on exactly n calendar days earlier in the same partition, else null.

    The frame holds only the row whose day number is current - n; the panel
    has at most one row per device and day, so ``max`` just picks it.
    """
    return F.max(F.col(col)).over(window.rangeBetween(-n, -n))


def calendar_lag_values(df: DataFrame, col: str, spec: PanelSpec = DISK,
                        partition_cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per reading and lag n: the value of ``col`` exactly n calendar days earlier."""
    w = _day_window(spec, partition_cols)
    with_num = df.withColumn(DAY_NUMBER, F.unix_date(F.col(spec.day)))
    lagged = with_num.select(
        *partition_cols, *spec.key, spec.day,
        *[value_days_before(col, n, w).alias(f"_lag_{n}") for n in spec.lags],
    )
    stacked = F.explode(F.array(*[
        F.struct(F.lit(n).alias("lag"), F.col(f"_lag_{n}").alias("prior_value")) for n in spec.lags
    ]))
    return lagged.select(*partition_cols, *spec.key, spec.day, stacked.alias("_l")).select(
        *partition_cols, *spec.key, spec.day, "_l.lag", "_l.prior_value"
    )


def slope_expr(col: str, spec: PanelSpec, window) -> Column:
    """sum over lags of (v(d) - v(d - n)), divided by the number of lags; null if any term is."""
    terms = [F.col(col) - value_days_before(col, n, window) for n in spec.lags]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total / F.lit(float(len(spec.lags)))


def add_slopes(df: DataFrame, spec: PanelSpec = DISK, partition_cols: tuple[str, ...] = ()) -> DataFrame:
    """Add ``<metric>_slope`` for every metric, computed within ``partition_cols`` + key."""
    w = _day_window(spec, partition_cols)
    out = df.withColumn(DAY_NUMBER, F.unix_date(F.col(spec.day)))
    out = out.withColumns({f"{m}_slope": slope_expr(m, spec, w) for m in spec.metrics})
    return out.drop(DAY_NUMBER)


def metric_slopes(clean: DataFrame, spec: PanelSpec = DISK, partition_cols: tuple[str, ...] = ()) -> DataFrame:
    """Key, day and the trend of every metric; raw metrics are differenced as logs."""
    feats = add_slopes(log_raw_metrics(clean, spec), spec, partition_cols)
    return feats.select(*partition_cols, *spec.key, spec.day, *spec.slope_cols)


def attach_age(df: DataFrame, registry: DataFrame, spec: PanelSpec = DISK) -> DataFrame:
    """Add ``dt_first`` from the registry and ``days`` = day - dt_first.

    0 on the first day, null when unregistered, negative when the registry
    day is later than the reading; never clamped.
    """
    joined = df.join(registry.select(*spec.key, "dt_first"), list(spec.key), "left")
    return joined.withColumn("days", F.datediff(F.col(spec.day), F.col("dt_first")))


def calendar_columns(day: Column, calendar: Column) -> dict[str, Column]:
    nxt = days_to_next(day, calendar)
    last = days_since_last(day, calendar)
    return {
        "month": month_cosine(day),
        "days_to_next_holiday": nxt,
        "days_to_last_holiday": last,
        "day_position": position_between(last, nxt),
    }


def add_calendar_features(df: DataFrame, calendar: Column, spec: PanelSpec = DISK) -> DataFrame:
    """Season and holiday-distance features of each row's day (a holiday is not its own neighbour)."""
    return df.withColumns(calendar_columns(F.col(spec.day), calendar))


def calendar_flags(df: DataFrame, calendar: Column, spec: PanelSpec = DISK) -> DataFrame:
    day = F.col(spec.day)
    return df.withColumns({"is_holiday": F.array_contains(calendar, day), "weekday": iso_weekday(day)})


def ratio_columns(attributes) -> dict[str, Column]:
    """ratio_n = raw / normalized of attribute n; null when either is missing or the divisor is 0."""
    cols = {}
    for n in attributes:
        raw, norm = F.col(f"smart_{n}raw"), F.col(f"smart_{n}_normalized")
        cols[f"ratio_{n}"] = F.when(~F.isnan(raw) & ~F.isnan(norm) & (norm != 0), raw / norm)
    return cols


def raw_normalized_ratios(df: DataFrame, attributes, spec: PanelSpec = DISK) -> DataFrame:
    """Key, day and the ``ratio_columns`` of each reading."""
    return df.select(*spec.key, spec.day, *[c.alias(k) for k, c in ratio_columns(attributes).items()])


def positive_count(spec: PanelSpec = DISK) -> Column:
    """How many metrics, as stored, are above zero; null and NaN count as not positive."""
    flags = [F.when((F.col(m) > 0) & ~F.isnan(F.col(m)), 1).otherwise(0) for m in spec.metrics]
    total = flags[0]
    for f in flags[1:]:
        total = total + f
    return total.cast("int")


def count_positive_metrics(df: DataFrame, spec: PanelSpec = DISK) -> DataFrame:
    """Key, day and the ``positive_count`` of each reading."""
    return df.select(*spec.key, spec.day, positive_count(spec).alias("positive_metrics"))


def build_features(panel: DataFrame, registry: DataFrame, calendar: Column, spec: PanelSpec = DISK,
                   partition_cols: tuple[str, ...] = ()) -> DataFrame:
    """The full feature transform shared by training and scoring.

    ``panel`` holds one row per (partition_cols, key, day).  The registry is
    joined first, then raw metrics become logs, then trends are computed
    within each partition (a training window or a scoring batch), then the
    calendar columns are added.  The row count is preserved.  Joining before
    the window lets one shuffle on the key serve both: a hash partitioning on
    the key also clusters (partition_cols, key), so when the registry is too
    large to broadcast, the window reuses the join's partitioning.
    """
    aged = attach_age(panel, registry, spec)
    feats = add_slopes(log_raw_metrics(aged, spec), spec, partition_cols)
    return add_calendar_features(feats, calendar, spec)


def feature_columns(spec: PanelSpec = DISK) -> list[str]:
    """Feature columns in output order: metrics, slopes, age and calendar."""
    return [*spec.metrics, *spec.slope_cols, "days", "month", "days_to_next_holiday",
            "days_to_last_holiday", "day_position"]
