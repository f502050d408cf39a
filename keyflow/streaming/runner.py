"""Running a streaming query into a change-log result table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from keyflow.sinks import change_log
from keyflow.sinks.files import exists, mark

log = logging.getLogger(__name__)

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, off the JVM heap, so state that never
    expires (per-author counts and sets) can grow past executor memory."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def retire(spark: SparkSession, checkpoint: str) -> None:
    """Mark a job's progress as replaced, so that nobody resumes from it."""
    mark(spark, f"{checkpoint}-retired")


def refuse_retired(spark: SparkSession, checkpoint: str) -> None:
    if exists(spark, f"{checkpoint}-retired"):
        raise ValueError(f"{checkpoint} was replaced by a replay; resume the current generation instead")


def run_into_table(
    stream: DataFrame,
    result_root: str,
    checkpoint: str,
    key: list[str],
    mode: str = "update",
    until_caught_up: bool = True,
    name: str | None = None,
    every: str = "0 seconds",
):
    """Start ``stream`` writing the rows of each ``key`` that changed per micro-batch into ``result_root``.

    With ``until_caught_up`` the query processes all input present at start
    (``availableNow``) and returns once stopped; otherwise it keeps running, with a micro-batch
    ``every`` so often, and the started query is returned. The checkpoint carries progress and state, so a
    restart with the same paths resumes without loss or double counting.
    """
    refuse_retired(stream.sparkSession, checkpoint)
    use_rocksdb(stream.sparkSession)

    def write(batch: DataFrame, batch_id: int) -> None:
        change_log.write_batch(change_log.changed_rows(batch, batch_id, result_root, key), batch_id, result_root)
        log.info("%s: committed batch %d", name or result_root, batch_id)

    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception():
            raise RuntimeError(str(query.exception()))
        return query
    return writer.trigger(processingTime=every).start()
