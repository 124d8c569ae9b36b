"""File-system checks through Hadoop's FileSystem API.

They go through the JVM so that the same code works for local folders, HDFS
and object stores alike.
"""

from __future__ import annotations

import hashlib

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a Hive-style partition column that hold a completed write.

    A partition folder counts only when it contains at least one data file, so a
    write that stopped before committing its files is not taken as stored.
    """
    prefix = f"{column}="
    out = []
    for name in list_children(spark, path):
        if not name.startswith(prefix):
            continue
        files = [f for f in list_children(spark, f"{path}/{name}") if not f.startswith((".", "_"))]
        if files:
            out.append(name[len(prefix):])
    return out


def data_files(spark: SparkSession, path: str) -> list[str]:
    """All files under ``path``, or the file itself; hidden ones and markers are left out."""
    fs, hpath = _fs_and_path(spark, path)
    root, found, it = fs.makeQualified(hpath).toString(), [], fs.listFiles(hpath, True)
    while it.hasNext():
        name = it.next().getPath().toString()
        if not any(part.startswith(("_", ".")) for part in name[len(root):].split("/")):
            found.append(name)
    return sorted(found)


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, which may be compressed; empty for an empty file."""
    fs, hpath = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(spark.sparkContext._jsc.hadoopConfiguration()).getCodec(hpath)
    stream = fs.open(hpath)
    try:
        text = codec.createInputStream(stream) if codec else stream
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(text, "UTF-8")).readLine() or ""
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file, used as a commit marker after a multi-step write."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    jvm = spark.sparkContext._jvm
    data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return str(data)


def fingerprint(spark: SparkSession, paths) -> str:
    """A short digest of the sizes and modification times of the files under ``paths``.

    Stores derived from input tables carry it in their folder name, so a
    changed input is never served from results stored for an older one.
    """
    parts = []
    for p in sorted(paths):
        fs, hpath = _fs_and_path(spark, p)
        if not fs.exists(hpath):
            parts.append(f"{p}:missing")
            continue
        it = fs.listFiles(hpath, True)
        while it.hasNext():
            st = it.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:10]


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst`` if ``dst`` does not exist yet; True when moved."""
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    if fs.exists(d):
        return False
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, d))


def rename_new(spark: SparkSession, src: str, dst: str) -> bool:
    """Move a file to a name that must be free; of several callers with one ``dst`` only the first gets True.

    The check and the move are one step on HDFS and on stores that keep to its contract; on a local disk they are two.
    """
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    _, s = _fs_and_path(spark, src)
    fs, d = _fs_and_path(spark, dst)
    fs.mkdirs(d.getParent())
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(s, d, gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))
    except Py4JJavaError as error:
        if fs.exists(d):
            return False
        raise error
    return True


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this package created in the same run (a staging copy that lost a race)."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)
