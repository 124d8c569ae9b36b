"""Session settings and the shared working folder.

Jobs that store state (labelled months, the registry, models, stream
progress) write under the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared storage on a cluster.  Only a local session without that
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import getpass
import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings this package relies on; everything else stays at Spark's defaults.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "faultcast",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or a directory already set on the
    context).  A local session without one gets a new temporary folder; a
    cluster session without one is an error, because a machine-local folder is
    not visible to the executors.  The local fallback is one folder per machine
    user, so stored months and models of an input are reused across runs, as
    they are under a configured checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        fallback = os.path.join(tempfile.gettempdir(), f"faultcast-{getpass.getuser()}")
        current = sc.getCheckpointDir()
        if current and not current.startswith(("file:" + fallback, fallback)):
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = fallback
        os.makedirs(root, exist_ok=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the checkpoint root for stored tables of this package."""
    return "/".join([checkpoint_root(spark), "faultcast", *parts])


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A new folder of this call alone, for results that are read later: no other run overwrites them."""
    return work_dir(spark, *parts, uuid.uuid4().hex)


def input_tag(path: str) -> str:
    """Short stable name for an input folder, so stores of different inputs never mix."""
    base = path.rstrip("/").rsplit("/", 1)[-1] or "root"
    digest = hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:10]
    return f"{base}-{digest}"
