"""Enrolment files taken in without end, and student totals kept current from them.

Two queries run side by side. The publisher reads new lines, sets bad ones aside with their reason and
publishes the good ones to an enrolment topic, keyed by year, where offsets go on from micro-batch to
micro-batch. The consumer reads that topic, decodes its records and adds them up in a result table that can
be read at any time. Each keeps its own progress, so either may stop and start again.

A micro-batch's records enter the topic in one rename, and a retried micro-batch that finds its
records there leaves them: every line is published once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from keyflow import schemas
from keyflow.functions import enrolment as enr
from keyflow.plans.enrolment import classify, decode_records
from keyflow.session import run_dir, use_utc
from keyflow.sinks import change_log
from keyflow.sinks.files import exists, make_folder, names, rename
from keyflow.sinks.topic_table import assign_offsets, assign_partitions, end_offsets
from keyflow.sources.topics import stream_table
from keyflow.streaming.runner import run_into_table

LINES = "source_file string, line_number long, line string"
KEY = ["year", "group", "sector", "sex"]
TOTALS = "year int, group string, sector string, sex string, n_records bigint, n_students bigint, n_null_counts bigint"


def publish_batch(lines: DataFrame, batch_id: int, folder: str, n_partitions: int = 12) -> None:
    """Publish the good lines of one micro-batch to ``folder``/enrolments.parquet and the bad ones to ``folder``/rejects."""
    spark, topic = lines.sparkSession, f"{folder}/enrolments.parquet"
    published = f"{topic}/batch_id={batch_id}"
    if exists(spark, published):
        return
    parsed = classify(enr.with_fields(enr.data_lines(lines))).persist()
    parsed.where("reason is not null").select("source_file", "line_number", "line", "reason").write.mode("overwrite").parquet(
        f"{folder}/rejects/batch_id={batch_id}")
    records = parsed.where("reason is null").select(
        "source_file", "line_number", enr.record_key().alias("key"), enr.encode_non_empty().cast("binary").alias("value"))
    earlier = [int(name.removeprefix("batch_id=")) for name in names(spark, f"{folder}/ends")]
    last = max((i for i in earlier if i < batch_id), default=None)
    ends = spark.read.parquet(f"{folder}/ends/batch_id={last}") if last is not None else spark.createDataFrame(
        [], "partition int, next_offset long")
    numbered = assign_offsets(assign_partitions(records, n_partitions), [F.col("source_file"), F.col("line_number")], ends)
    staging = f"{topic}/_staging/{batch_id}-{uuid.uuid4().hex}"
    numbered.select("key", "value", F.lit("enrolments").alias("topic"), "partition", "offset",
                    F.current_timestamp().alias("timestamp")).write.parquet(staging)
    written = end_offsets(spark.read.schema(schemas.ENVELOPE).parquet(staging))
    written.unionByName(ends).groupBy("partition").agg(F.max("next_offset").alias("next_offset")).write.mode(
        "overwrite").parquet(f"{folder}/ends/batch_id={batch_id}")
    rename(spark, staging, published)
    parsed.unpersist()


def start_publisher(spark: SparkSession, root: str, folder: str, every: str | None = "10 seconds") -> StreamingQuery:
    """Start publishing new enrolment lines; the query runs until it is stopped or, with ``every`` None, has caught up."""
    use_utc(spark)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_table(spark, root, "enrolment_csv", LINES).writeStream
        .foreachBatch(lambda batch, i: publish_batch(batch, i, folder))
        .option("checkpointLocation", f"{folder}/publisher").trigger(**trigger).start()
    )


def totals(records: DataFrame) -> DataFrame:
    """Records, students and missing student counts per year, programme group, sector and sex."""
    return decode_records(records).where(F.col("skip_reason").isNull()).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.coalesce(F.sum(F.col("studentCount").cast("long")), F.lit(0)).alias("n_students"),
        F.count_if(F.col("studentCount").isNull()).alias("n_null_counts"),
    )


def start_totals(spark: SparkSession, folder: str, every: str | None = "10 seconds") -> StreamingQuery:
    """Start adding up the published records; runs like ``start_publisher``."""
    use_utc(spark)
    make_folder(spark, f"{folder}/enrolments.parquet")
    records = stream_table(spark, folder, "enrolments", StructType([*schemas.ENVELOPE, StructField("batch_id", LongType())]))
    return run_into_table(totals(records), f"{folder}/result", f"{folder}/consumer", KEY,
                          until_caught_up=every is None, name="enrolment_totals", every=every or "")


def read_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The totals as of the consumer's last finished micro-batch; the queries may be running."""
    return change_log.read_current(spark, f"{folder}/result", KEY, TOTALS)


def live_enrolment_totals(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Publish all enrolment lines that are there, add them up and return the totals; the same ``state_dir`` resumes."""
    folder = state_dir or run_dir(spark, "enrolment_totals")
    start_publisher(spark, root, folder, every=None).awaitTermination()
    start_totals(spark, folder, every=None)
    return read_totals(spark, folder)
