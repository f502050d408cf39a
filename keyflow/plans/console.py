"""Loading console producer files into topic tables.

Schedule files hold ``key:title`` lines and post backups ``key&JSON`` lines. Lines
are split at the first separator, numbered in (file, line) order and appended to a
topic table in that order; lines without a separator are reported as rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.ordering import global_position
from keyflow.session import run_dir, use_utc
from keyflow.sinks.topic_table import append_records
from keyflow.sources.keyed_text import keyed_text_scan as split_lines
from keyflow.sources.topics import read_table

CONSOLE = "console_files"
SCHEDULE_FILES = "console/schedule-*.txt"
POST_FILES = "console/posts-backup-*.txt"


def keyed_text_scan(spark: SparkSession, root: str) -> DataFrame:
    """Console lines split at their first separator into key and value."""
    use_utc(spark)
    return split_lines(read_table(spark, root, CONSOLE))


def _publish(spark: SparkSession, root: str, pattern: str, sep: str, topic: str,
             n_partitions: int, out: str) -> DataFrame:
    use_utc(spark)
    rows = split_lines(read_table(spark, root, CONSOLE), {pattern: sep})
    rows.where(F.col("key").isNull()).select(
        "source_file", "line_number", F.col("value").alias("line")
    ).write.mode("overwrite").parquet(f"{out}/rejects")
    accepted = global_position(
        rows.where(F.col("key").isNotNull()), [F.col("source_file"), F.col("line_number")], "seq"
    ).withColumn("seq", F.col("seq").cast("long"))
    records = accepted.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "seq"
    )
    written = append_records(records, f"{out}/topic", topic, n_partitions, [F.col("seq")])
    return written.select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"), "seq"
    )


def publish_schedule_file(spark: SparkSession, root: str, n_partitions: int = 2,
                          out: str | None = None) -> DataFrame:
    """Console schedule lines (key:title) appended to a schedule topic table."""
    out = out or run_dir(spark, "publish_schedule")
    return _publish(spark, root, SCHEDULE_FILES, ":", "talk_schedule", n_partitions, out)


def publish_post_backup(spark: SparkSession, root: str, n_partitions: int = 4,
                        out: str | None = None) -> DataFrame:
    """Console post backup lines (key&JSON) appended to a post topic table, unvalidated."""
    out = out or run_dir(spark, "publish_posts")
    return _publish(spark, root, POST_FILES, "&", "posts_json", n_partitions, out)
