"""Loading the input tables of a folder for the disk preset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from faultcast.sources.fs import fingerprint
from faultcast.sources.side_tables import calendar_days, calendar_literal, registry_by_key
from faultcast.sources.telemetry import clean_readings, read_table, valid_rows, validate
from faultcast.spec import DISK

TELEMETRY = "disk_smart_log"
FAULTS = "fault_tags"
REGISTRY = "disk_first_seen"
SCORES = "disk_scores"
HOLIDAYS = "holidays"
MANIFEST = "ensemble_manifest"


def telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TELEMETRY)


def validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate(telemetry(spark, tables_dir), DISK)


def valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_rows(telemetry(spark, tables_dir), DISK)


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_readings(valid(spark, tables_dir), DISK)


def faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FAULTS)


def registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry_by_key(read_table(spark, tables_dir, REGISTRY), DISK)


def calendar(spark: SparkSession, tables_dir: str) -> Column:
    return calendar_literal(calendar_days(read_table(spark, tables_dir, HOLIDAYS)))


def manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MANIFEST)


def scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SCORES)


# Tables whose content the stored months and models depend on.
MODEL_INPUTS = (TELEMETRY, FAULTS, REGISTRY, HOLIDAYS, MANIFEST)


def input_version(spark: SparkSession, tables_dir: str, names=MODEL_INPUTS) -> str:
    """Digest of the input tables' files, part of every store derived from them."""
    root = tables_dir.rstrip("/")
    return fingerprint(spark, [f"{root}/{n}.parquet" for n in names])
