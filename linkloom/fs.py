"""Small file-system helpers over Hadoop's FileSystem API.

They work for any URI Spark can read (local paths, HDFS, object stores) and
are used only for metadata: listing batch directories, testing for commit
markers and writing small JSON documents.
"""

from __future__ import annotations

import time

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of ``path`` (empty when it is absent)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _path(spark, path)
    fs.mkdirs(p)


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    fs, p = _path(spark, path)
    out = fs.create(p, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def age_seconds(spark: SparkSession, path: str) -> float:
    """How long ago a file was written."""
    fs, p = _path(spark, path)
    return time.time() - fs.getFileStatus(p).getModificationTime() / 1000


def create(spark: SparkSession, path: str, text: str = "") -> bool:
    """Make a file that must not exist yet; false if another writer made it first."""
    if exists(spark, path):
        return False
    try:
        write_text(spark, path, text)
    except Py4JJavaError as error:
        if "FileAlreadyExists" in str(error.java_exception):
            return False
        raise
    return True


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path`` (empty when it is absent)."""
    fs, p = _path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()] if fs.exists(p) else []


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _path(spark, path)
    stream = fs.open(p)
    jvm = spark.sparkContext._jvm
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")
