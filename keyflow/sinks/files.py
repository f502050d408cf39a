"""Small file-system helpers over the Hadoop API Spark already uses."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst`` in one file-system rename (atomic for a folder on
    HDFS and local disks); False when ``dst`` already exists."""
    fs, hsrc = _fs(spark, src)
    _, hdst = _fs(spark, dst)
    if fs.exists(hdst):
        return False
    return bool(fs.rename(hsrc, hdst))


def names(spark: SparkSession, folder: str) -> list[str]:
    """The names of what lies in ``folder``, in order; none if there is no such folder."""
    fs, hpath = _fs(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath)) if fs.exists(hpath) else []


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file, with its folders, in one step that readers see whole or not at all."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, True).close()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)
