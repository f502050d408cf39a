"""The enrolment consumer as a continuous job.

A named consumer group resumes from its committed positions, sees only committed
transactions, decodes each record and commits its new positions after every
micro-batch. Records of a transaction whose marker has not arrived yet are held in
a pending table and released (or dropped) by a later micro-batch, so the final
result does not depend on where micro-batch boundaries fall. Every step is a
batch DataFrame plan over the micro-batch and small state tables, so a producer
writing a large share of the topic is spread over many tasks.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow import schemas
from keyflow.plans.enrolment import ENVELOPE, decode_records
from keyflow.schemas import ENROLMENT_NAMES
from keyflow.session import run_dir, use_utc
from keyflow.sinks.files import exists
from keyflow.sources import committed
from keyflow.sources.topics import read_table, stream_table

log = logging.getLogger(__name__)

RECORD_COLS = ["topic", "partition", "offset", "timestamp", "key", "value", "producer_id", "transactional"]


MARKER_COLS = ["topic", "partition", "offset", "producer_id", "marker"]


def _last_committed(spark: SparkSession, folder: str, before: int | None = None) -> Row | None:
    """The commit (batch_id, total) of the latest micro-batch, or of the latest below ``before``."""
    if not exists(spark, f"{folder}/_commits"):
        return None
    commits = spark.read.schema("batch_id long, total long").parquet(f"{folder}/_commits")
    if before is not None:
        commits = commits.where(F.col("batch_id") < before)
    return commits.agg(F.max(F.struct("batch_id", "total")).alias("c")).first()["c"]


def consume_batch(batch: DataFrame, batch_id: int, folder: str, positions: DataFrame) -> None:
    """Process one micro-batch of enrolment records and transaction markers.

    Each batch starts from the state of the last committed batch below it, so a retry
    repeats the same work. The state is the records of open transactions, the markers that
    later records may still need, and the number of records decoded so far.
    """
    spark = batch.sparkSession
    batch.persist()
    arrived = batch.where(F.col("kind") == "record").select(*RECORD_COLS)
    records = arrived.join(positions, ["topic", "partition"]).where(
        F.col("offset") >= F.col("position")).select(*RECORD_COLS)
    txn = records.where(F.col("transactional"))
    markers = batch.where(F.col("kind") == "marker").select(*MARKER_COLS)
    last = _last_committed(spark, folder, batch_id)
    if last is not None:
        state = f"batch_id={last['batch_id']}"
        txn = txn.unionByName(spark.read.schema(txn.schema).parquet(f"{folder}/pending/{state}"))
        markers = markers.unionByName(spark.read.schema(markers.schema).parquet(f"{folder}/markers/{state}"))
    # Records arrive in offset order, so markers below the highest offset have done their work.
    ends = arrived.groupBy("topic", "partition").agg(F.max("offset").alias("end"))
    markers.join(ends, ["topic", "partition"], "left").where(
        F.col("end").isNull() | (F.col("offset") > F.col("end"))
    ).select(*MARKER_COLS).write.mode("overwrite").parquet(f"{folder}/markers/batch_id={batch_id}")

    resolved = committed.resolve(txn, markers).persist()
    resolved.where(F.col("marker").isNull()).drop("marker").write.mode("overwrite").parquet(
        f"{folder}/pending/batch_id={batch_id}"
    )
    visible = records.where(~F.coalesce(F.col("transactional"), F.lit(False))).unionByName(
        resolved.where(F.col("marker") == "COMMIT").drop("marker")
    )
    decoded = _decoded(visible)
    decoded.write.mode("overwrite").partitionBy("status").parquet(f"{folder}/records/batch_id={batch_id}")
    written = spark.read.schema(decoded.schema).parquet(f"{folder}/records/batch_id={batch_id}")
    counts = {r["status"]: r["count"] for r in written.groupBy("status").count().collect()}  # two rows at most
    log.warning("skipped %d records; %s/records/batch_id=%d/status=skipped lists each with its position and reason",
                counts.get("skipped", 0), folder, batch_id)
    # The group's new positions: one past the last record it read per partition.
    records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset")).withColumn(
        "committed_at", F.current_timestamp()
    ).write.mode("overwrite").parquet(f"{folder}/positions/batch_id={batch_id}")
    total = counts.get("decoded", 0) + (last["total"] if last is not None else 0)
    spark.createDataFrame([(batch_id, total)], "batch_id long, total long").withColumn(
        "committed_at", F.current_timestamp()
    ).write.mode("append").parquet(f"{folder}/_commits")
    log.info("batch %d: %d records decoded, %d in total", batch_id, counts.get("decoded", 0), total)
    resolved.unpersist()
    batch.unpersist()


def _decoded(records: DataFrame) -> DataFrame:
    return decode_records(records).withColumn(
        "status", F.when(F.col("skip_reason").isNull(), F.lit("decoded")).otherwise(F.lit("skipped"))
    )


def decoded_records(spark: SparkSession, folder: str) -> DataFrame:
    """The decoded records of all committed micro-batches."""
    none = _decoded(spark.createDataFrame([], schemas.ENROLMENT_ENVELOPE))
    last = _last_committed(spark, folder)
    if last is None:
        return none.select(*ENVELOPE, *ENROLMENT_NAMES)
    rows = spark.read.schema(none.schema.add("batch_id", "long")).parquet(f"{folder}/records").where(
        (F.col("batch_id") <= last["batch_id"]) & (F.col("status") == "decoded")
    )
    return rows.select(*ENVELOPE, *ENROLMENT_NAMES)


def _start_positions(spark: SparkSession, root: str, group: str, folder: str) -> DataFrame:
    """The group's positions when the job first started; from then on the job keeps its own."""
    if not exists(spark, f"{folder}/start/_SUCCESS"):
        committed.committed_positions(read_table(spark, root, "consumer_commits")).where(
            F.col("group_id") == group
        ).select("topic", "partition", "position").write.mode("overwrite").parquet(f"{folder}/start")
    return spark.read.schema("topic string, partition int, position long").parquet(f"{folder}/start")


def start_enrolment_consumer(spark: SparkSession, root: str, folder: str, group: str = "enrolment-readers",
                             every: str | None = "10 seconds") -> StreamingQuery:
    """Start consuming the enrolment topic for ``group``; the query runs until it is stopped,
    or, with ``every`` None, until it has caught up. ``decoded_records`` reads its result."""
    use_utc(spark)
    positions = _start_positions(spark, root, group, folder)
    records = stream_table(spark, root, "enrolment_log", schemas.ENROLMENT_ENVELOPE).select(
        *RECORD_COLS, F.lit("record").alias("kind"), F.lit(None).cast("string").alias("marker")
    )
    markers = stream_table(spark, root, "txn_markers", schemas.TXN_MARKERS).select(
        "topic", "partition", "offset", "timestamp",
        F.lit(None).cast("binary").alias("key"), F.lit(None).cast("binary").alias("value"),
        "producer_id", F.lit(None).cast("boolean").alias("transactional"),
        F.lit("marker").alias("kind"), "marker",
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        records.unionByName(markers).writeStream
        .foreachBatch(lambda b, i: consume_batch(b, i, folder, positions))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def live_enrolment_consume(spark: SparkSession, root: str, group: str = "enrolment-readers",
                           state_dir: str | None = None) -> DataFrame:
    """Consume the enrolment topic for ``group`` until caught up; the same ``state_dir`` resumes."""
    folder = state_dir or run_dir(spark, "live_enrolment")
    start_enrolment_consumer(spark, root, folder, group, every=None).awaitTermination()
    return decoded_records(spark, folder)
