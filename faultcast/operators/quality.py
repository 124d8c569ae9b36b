"""Data-quality reports: exact copies, the daily grain, uninformative columns and stage counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.spec import DISK, PanelSpec


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns.

    Spark's distinct treats two nulls, and two NaN, in the same column as
    equal.  It is a hash aggregation over all columns with map-side combine,
    so a device that resends the same row many times is reduced before the
    shuffle.
    """
    return df.distinct()


def grain_conflicts(valid: DataFrame, spec: PanelSpec = DISK) -> DataFrame:
    """Device-days delivered more than once, with the number of distinct copies.

    Two aggregations: the first collapses exact copies (map-side combined), the
    second counts per device and day.  No group ever holds raw rows of a day.
    """
    cols = valid.columns
    per_copy = valid.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_copy.groupBy(*spec.key, spec.day)
        .agg(F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_rows") > 1)
        .withColumn("conflicting", F.col("n_distinct") > 1)
    )


def prune_report(spark: SparkSession, valid: DataFrame, columns: list[str]) -> DataFrame:
    """Per numeric column: non-null count, distinct non-null values, and whether it is kept.

    A column is kept when it has at least two distinct values.  Computed as one
    unpivot followed by a two-level aggregation: the first level dedupes
    (column, value) pairs with map-side combine, so the distinct count never
    needs all values of a column in one task.
    """
    stacked = valid.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.nanvl(F.col(c), F.lit(None).cast("double")).alias("v"))
            for c in columns
        ])).alias("_s")
    ).select("_s.column_name", "_s.v").where(F.col("v").isNotNull())
    per_value = stacked.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_value.groupBy("column_name").agg(
        F.sum("_n").cast("bigint").alias("non_null"), F.count(F.lit(1)).alias("n_distinct")
    )
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    return (
        names.join(agg, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
            F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        )
        .withColumn("kept", F.col("n_distinct") >= 2)
    )


def late_reading_counts(validated: DataFrame, spec: PanelSpec = DISK, parsed_day: str = "day") -> DataFrame:
    """Per delivered file day: rows, malformed rows, late rows, largest delay and devices."""
    day = F.col(parsed_day)
    fd = F.col(spec.file_day)
    delay = F.datediff(fd, day)
    return validated.groupBy(spec.file_day).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(day.isNull()).alias("n_invalid"),
        F.count_if(day.isNotNull() & (day < fd)).alias("n_late"),
        F.coalesce(F.max(F.when(day.isNotNull(), F.greatest(delay, F.lit(0)))), F.lit(0)).cast("int").alias("max_delay"),
        F.count_distinct(*[F.col(c) for c in spec.key]).alias("n_disks"),
    )


def approx_entities_per_day(valid: DataFrame, spec: PanelSpec = DISK, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices per day (HyperLogLog++) and the exact row count."""
    key = F.concat_ws("\u0001", *[F.col(c).cast("string") for c in spec.key])
    return valid.groupBy(spec.day).agg(
        F.approx_count_distinct(key, rsd).cast("bigint").alias("n_disks"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def fleet_daily_health(clean: DataFrame, spec: PanelSpec = DISK, temperature: str = "smart_194raw",
                       reallocated: str = "smart_5raw") -> DataFrame:
    """Per day and model: disks reporting, mean and max temperature, and disks with reallocated sectors.

    Negative temperatures are the collector's missing-value sentinel and are
    left out of the temperature figures.  One aggregation over the daily grain
    with map-side combine; the output has one row per day and model, so it
    stays small whatever the fleet size.
    """
    t, r = F.when(F.col(temperature) >= 0, F.col(temperature)), F.col(reallocated)
    return clean.groupBy(spec.day, "model").agg(
        F.count(F.lit(1)).alias("n_disks"),
        F.avg(t).alias("mean_temperature"),
        F.max(t).alias("max_temperature"),
        F.count_if(r > 0).alias("n_reallocated"),
    )
