"""Topic tables: keyed record logs stored as Parquet in the record envelope.

A topic named ``name`` lives at ``{root}/{name}.parquet``, a single file or a folder
of files. Batch readers get a plain DataFrame; stream readers get a streaming
DataFrame that starts at the earliest record and resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keyflow import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of ``root`` by name."""
    return spark.read.parquet(table_path(root, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType = schemas.ENVELOPE,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a topic table as an unbounded stream from its earliest records.

    New files added to a table folder are picked up as later micro-batches; the
    checkpoint of the consuming query records which files were read, so a restart
    resumes without reading a file twice.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    # A single-file table: stream its folder, restricted to that file name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
