"""Small helpers shared by the text operators: words, bounded Arrow slices, label folds, stored tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.session import work_dir

SLICE_BYTES = 4 << 20


def words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of anything but space and the ASCII controls 9 to 13; A-Z become a-z.

    ``bytes.split`` and ``bytes.lower`` have exactly this ASCII meaning, unlike their ``str`` namesakes.
    """
    return text.lower().split() if text else []


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the text of one slice stays near ``most`` bytes (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > most:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


def as_bytes(text: str | Column) -> Column:
    """The UTF-8 bytes of a text column; null stays null."""
    return F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary")


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold: crc32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def run_folder(spark: SparkSession, what: str) -> str:
    """A folder of this call alone in the shared checkpoint storage."""
    return work_dir(spark, what, uuid.uuid4().hex)


def stored(df: DataFrame, folder: str, name: str, partitions: int | None = None) -> DataFrame:
    """Write a table to shared storage and read it back, which cuts its lineage and outlives lost executors."""
    (df.coalesce(partitions) if partitions else df).write.mode("error").parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(text, label, n) of up to ``most`` labelled documents to fit a model on; ``n`` orders them by a hash of their ids.

    Labels other than 0 and 1 are not learned from.  The bound keeps what a model is fitted on small however large the
    corpus is; it never touches what is scored.
    """
    chosen = labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label")).where("label IN (0, 1)")
    chosen = chosen.distinct().withColumn("n", F.xxhash64("_id", F.lit(11))).orderBy("n", "_id", "label").limit(most)
    rows = docs.select("doc_id", as_bytes("text").alias("text")).where("text IS NOT NULL")
    return rows.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text", "label", "n")


def calibrated(raw: np.ndarray, label: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns a raw score into the chance of label 1 (damped Newton)."""
    x = np.column_stack([raw, np.ones(len(raw))])
    w = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        w -= np.clip(np.linalg.solve(hessian, x.T @ (p - label) + 1e-3 * w), -2, 2)
    return float(w[0]), float(w[1])
