"""From delivered CSV files to labelled months."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultcast.operators.faults import attach_last_seen
from faultcast.plans.preparation import StoreReport, materialize_missing_periods, read_store
from faultcast.sources import fs
from faultcast.sources.telemetry import telemetry_csv_schema, union_by_name, valid_rows
from faultcast.spec import DISK, PanelSpec

#: How delivered files write text: quotes doubled, line breaks and outer spaces kept, and nulls told from empty text.
CSV_FORMAT = {"header": "true", "escape": '"', "nullValue": "\\N", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


#: The file that a delivered row came from.
SOURCE_FILE = "source_file"


@dataclass(frozen=True)
class Delivery:
    """Delivered rows, and which columns each file lacks.

    rows     rows of all accepted files, each with its ``source_file``
    lacking  for every accepted file: its wanted columns that the header lacks; they are null
    refused  for every refused file: its needed columns that the header lacks
    """

    rows: DataFrame
    lacking: dict[str, list[str]]
    refused: dict[str, list[str]]


def read_delivered(spark: SparkSession, paths: list[str], wanted: T.StructType, needed: Sequence[str] | None = None) -> Delivery:
    """Read CSV files by their own headers, which may differ in order and in columns from file to file.

    Files with the same header are read in one scan.  A file that lacks a ``needed`` column (by default any wanted one)
    is refused.  Only first lines are read on the driver.
    """
    files = [f for path in paths for f in fs.data_files(spark, path)]
    with ThreadPoolExecutor(16) as pool:
        headers = dict(zip(files, pool.map(lambda f: tuple(next(csv.reader([fs.first_line(spark, f)]), ())), files)))
    lacking = {f: [c.name for c in wanted if c.name not in header] for f, header in headers.items()}
    refused = {f: own for f, gone in lacking.items() if (own := [c for c in gone if needed is None or c in needed])}
    alike = defaultdict(list)
    for f in files:
        if f not in refused:
            alike[headers[f]].append(f)
    frames = [spark.createDataFrame([], T.StructType([*wanted, T.StructField(SOURCE_FILE, T.StringType())]))]
    for header, own in alike.items():
        # columns are told apart by their place, so that a repeated or odd name elsewhere in the header does no harm
        places = T.StructType([T.StructField(f"_{n}", T.StringType()) for n in range(len(header))])
        text = spark.read.options(**CSV_FORMAT, multiLine="true", enforceSchema="true").schema(places).csv(own)
        cells = [(F.col(f"_{header.index(c.name)}") if c.name in header else F.lit(None)).cast(c.dataType).alias(c.name) for c in wanted]
        frames.append(text.select(*cells, F.col("_metadata.file_path").alias(SOURCE_FILE)))
    return Delivery(union_by_name(frames), {f: c for f, c in lacking.items() if f not in refused}, refused)


def _all_of(delivery: Delivery) -> DataFrame:
    """The rows of a delivery in which no file may be refused."""
    if delivery.refused:
        raise ValueError("; ".join(f"{f} lacks the columns {', '.join(c)}" for f, c in delivery.refused.items()))
    return delivery.rows.drop(SOURCE_FILE)


def telemetry_schema(spec: PanelSpec = DISK, extra: tuple[str, ...] = ()) -> T.StructType:
    """Columns of delivered telemetry.  The collection time has no time zone, so no two readings of a day fall together."""
    return T.StructType([*telemetry_csv_schema(spec, extra), T.StructField(spec.order_col, T.TimestampNTZType()), T.StructField(spec.file_day, T.DateType())])


def load_daily_files(spark: SparkSession, folder: str, store: str, extra: tuple[str, ...] = (), spec: PanelSpec = DISK) -> Delivery:
    """Add the daily files of ``folder`` that ``store`` lacks to it, one partition per file, and return what it holds.

    Files are told apart by name.  Those without a key column, day or collection time are refused; other columns that a
    file lacks become null.
    """
    needed = [*spec.key, spec.raw_day, spec.order_col]
    delivery = read_delivered(spark, [folder], telemetry_schema(spec, extra), needed)
    name = F.element_at(F.split(SOURCE_FILE, "/"), -1)
    have = fs.partition_values(spark, store, SOURCE_FILE)
    new = delivery.rows.withColumn(SOURCE_FILE, name).where(~F.col(SOURCE_FILE).isin(have))
    if {f.rsplit("/", 1)[-1] for f in delivery.lacking} - set(have):
        new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(SOURCE_FILE).parquet(store)
    rows = spark.read.schema(new.schema).parquet(store) if fs.exists(spark, store) else new
    return Delivery(rows, delivery.lacking, delivery.refused)


def profile_files(delivery: Delivery, columns: Sequence[str]) -> DataFrame:
    """How full is every column of every file?  One row per file and column, refused files and lacking columns included.

    n_values counts what is neither null nor NaN; lowest and highest are of those values.
    """
    value = {c: F.when(~F.isnan(c), F.col(c)) for c in columns}
    stats = delivery.rows.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("n_rows"), *[
        F.struct(F.count(v).alias("n_values"), F.min(v).alias("lowest"), F.max(v).alias("highest")).alias(f"_{c}") for c, v in value.items()])
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_{c}").alias("_found")) for c in columns]))
    found = stats.select(SOURCE_FILE, "n_rows", cells.alias("_cell")).select(SOURCE_FILE, "n_rows", "_cell.column_name", "_cell._found.*")
    status = [(f.rsplit("/", 1)[-1], c, "refused" if f in delivery.refused else "lacking" if c in delivery.lacking[f] else "read")
              for f in [*delivery.refused, *delivery.lacking] for c in columns]
    expected = delivery.rows.sparkSession.createDataFrame(status, f"{SOURCE_FILE} string, column_name string, status string")
    none = F.lit(0).cast("long")
    return expected.join(found, [SOURCE_FILE, "column_name"], "left").select(
        SOURCE_FILE, "column_name", "status", F.coalesce("n_rows", none).alias("n_rows"), F.coalesce("n_values", none).alias("n_values"), "lowest", "highest")


def label_delivered(spark: SparkSession, telemetry: list[str], faults: list[str], last_seen: list[str], store: str,
                    spec: PanelSpec = DISK) -> tuple[DataFrame, StoreReport]:
    """Label every delivered month, store it in ``store``, and return the stored rows with each device's last day."""
    key = telemetry_csv_schema(spec).fields[:3]
    records = T.StructType([*key, T.StructField("fault_time", T.StringType()), T.StructField("tag", T.IntegerType()), T.StructField("src_order", T.LongType())])
    raw = _all_of(read_delivered(spark, telemetry, telemetry_schema(spec)))
    months = valid_rows(raw, spec).select(F.date_format(spec.day, "yyyyMM").alias("month")).distinct()
    report = materialize_missing_periods(spark, raw, _all_of(read_delivered(spark, faults, records)), store, [r.month for r in months.collect()], spec)
    last = _all_of(read_delivered(spark, last_seen, T.StructType([*key, T.StructField("dt_last", T.DateType())])))
    last = last.groupBy(*spec.key).agg(F.max("dt_last").alias("dt_last"))
    rows = attach_last_seen(read_store(spark, store), last, spec)
    return rows.select(*spec.key, spec.day, *spec.metrics, "fault_time", "dt_last", "label"), report
