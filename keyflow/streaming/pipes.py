"""Streaming copies, prints, replays and de-duplication of the post feed."""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.posts import with_defaults, with_posts
from keyflow.operators.posts import keyword_filter
from keyflow.session import run_dir, use_utc
from keyflow.sinks import change_log
from keyflow.sinks.files import exists, rename
from keyflow.sources.topics import stream_table
from keyflow.streaming import live
from keyflow.streaming.runner import retire, run_into_table

log = logging.getLogger(__name__)

ENVELOPE = ["key", "value", "topic", "partition", "offset", "timestamp"]


def copy_exactly_once(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Copy a stream into a Parquet table through the file sink.

    The sink's metadata log names the files of each committed batch, and readers
    of ``out`` list files through it: a failed batch stays invisible and its retry
    adds no duplicates, and a restart resumes from the checkpoint.
    """
    q = (
        stream.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def stream_scan(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Read the post topic as a stream from its earliest records into a table."""
    use_utc(spark)
    folder = state_dir or run_dir(spark, "stream_scan")
    stream = stream_table(spark, root, "post_log").select(*ENVELOPE)
    copy_exactly_once(stream, f"{folder}/records", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/records")


def idempotent_sink(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Copy the post topic so that retried or restarted writes add no duplicates."""
    use_utc(spark)
    folder = state_dir or run_dir(spark, "post_copy")
    stream = stream_table(spark, root, "post_log").select("topic", "partition", "offset", "key", "value")
    copy_exactly_once(stream, f"{folder}/records", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/records")


def printable_posts(posts: DataFrame) -> DataFrame:
    """Decoded posts as printed: key as text, value re-encoded with defaults."""
    return posts.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"),
        F.to_json(with_defaults(F.col("post")), {"ignoreNullFields": "false"}).alias("value"),
    )


def print_posts(spark: SparkSession, root: str, state_dir: str | None = None,
                num_rows: int = 20) -> DataFrame:
    """Print every decoded post with its key to the console as it arrives.

    The console shows ``num_rows`` rows per micro-batch; every row fed to it is also
    kept in a table, which is returned.
    """
    folder = state_dir or run_dir(spark, "print_posts")
    rows = printable_posts(live.stream_posts(spark, root))

    def show(batch: DataFrame, batch_id: int) -> None:
        printed = f"{folder}/printed/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(printed)
        spark.read.schema(batch.schema).parquet(printed).show(num_rows, truncate=False)

    q = (rows.writeStream.foreachBatch(show).option("checkpointLocation", f"{folder}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{folder}/printed").drop("batch_id")


REPLAYED = ["mentions", "hashtags", "talks"]


def replay_stream_results(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Rebuild the live results from the start of the topics, then stop.

    A replay discards the progress of all jobs: it starts a new generation with a fresh checkpoint and
    empty result tables, processes all input present at start, and then makes it the current one.
    Readers move to it only once it is complete: ``serving.live_listings`` lists the results in the folder that
    ``current_generation`` names. Earlier generations are retired then: no job resumes from their progress.
    ``retired_generations`` lists their folders, for whoever clears the storage.
    """
    base = base or run_dir(spark, "live")
    folder = run_dir(spark, "live_generation")
    live.live_mentions_per_user(spark, root, f"{folder}/mentions")
    live.live_hashtags_per_user(spark, root, f"{folder}/hashtags")
    talks = live.live_posts_per_talk(spark, root, f"{folder}/talks")
    earlier = _generations(spark, base)
    spark.createDataFrame([(folder, time.time_ns())], "folder string, number long").write.mode("append").parquet(f"{base}/_generations")
    for old in earlier:
        for result in REPLAYED:
            retire(spark, f"{old}/{result}/checkpoint")
    return talks


def _generations(spark: SparkSession, base: str) -> list[str]:
    """The folders of all finished replays, oldest first."""
    if not exists(spark, f"{base}/_generations"):
        return []
    return [r["folder"] for r in spark.read.parquet(f"{base}/_generations").orderBy("number").collect()]  # one for each replay


def current_generation(spark: SparkSession, base: str) -> str | None:
    return next(iter(_generations(spark, base)[-1:]), None)


def retired_generations(spark: SparkSession, base: str) -> list[str]:
    """The folders that later replays have replaced."""
    return _generations(spark, base)[:-1]


def stream_fan_out(spark: SparkSession, root: str, state_dir: str | None = None,
                   num_rows: int = 20) -> DataFrame:
    """Decode the post stream once and feed a console print and the three results.

    The first query decodes each micro-batch once and publishes the decoded posts
    as one folder per batch: written under a hidden staging folder, printed from
    there, so that no batch is held in memory, then renamed into place in one
    step, and skipped when a retried batch finds it already there. The mention,
    hashtag and talk queries stream from that table without decoding again, and
    see each batch whole and once. Returns one row per output with its current
    number of rows.
    """
    use_utc(spark)
    folder = state_dir or run_dir(spark, "fan_out")
    decoded_dir = f"{folder}/decoded"
    raw = stream_table(spark, root, "post_log")
    decoded = with_posts(raw)

    def decode_once(batch: DataFrame, batch_id: int) -> None:
        final = f"{decoded_dir}/batch_id={batch_id}"
        if exists(spark, final):
            return
        staging = f"{decoded_dir}/_staging/{batch_id}-{uuid.uuid4().hex}"
        batch.write.parquet(staging)
        printable_posts(spark.read.schema(batch.schema).parquet(staging)).show(num_rows, truncate=False)
        rename(spark, staging, final)

    q = (decoded.writeStream.foreachBatch(decode_once)
         .option("checkpointLocation", f"{folder}/checkpoint-decode")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    schema = decoded.schema.add("batch_id", "long")
    posts = spark.readStream.schema(schema).parquet(decoded_dir)
    schedule = stream_table(spark, root, "schedule_log")
    outputs = {
        "mentions": (live.mentions_stream(posts), ["user_name"], live.MENTIONS_SCHEMA),
        "hashtags": (live.hashtags_stream(posts), ["user_name"], live.HASHTAGS_SCHEMA),
        "talks": (live.talks_stream(posts, schedule), ["key"], live.TALKS_SCHEMA),
    }
    counts = []
    for name, (stream, key, ddl) in outputs.items():
        run_into_table(stream, f"{folder}/{name}/result", f"{folder}/{name}/checkpoint", key, name=name)
        counts.append((name, change_log.read_current(spark, f"{folder}/{name}/result", key, ddl).count()))
    counts.append(("console", spark.read.parquet(decoded_dir).count()))
    return spark.createDataFrame(counts, "output string, n_rows bigint")


def stream_dedupe_posts(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Pass each post id on once; records without an id pass through.

    Per id the state keeps the earliest delivery seen so far (log time, then
    partition, then offset) and the result table is updated when an earlier one
    arrives, so the final table holds exactly the earliest delivery of every id,
    whatever the micro-batch boundaries. Seen ids never expire.
    """
    folder = state_dir or run_dir(spark, "stream_dedupe")
    posts = live.stream_posts(spark, root).select(
        "topic", "partition", "offset", "timestamp", F.col("post.Id").alias("post_id")
    )
    with_id = posts.where(F.col("post_id").isNotNull()).groupBy("post_id").agg(
        F.min_by(F.struct("topic", "partition", "offset"),
                 F.struct("timestamp", "partition", "offset")).alias("r")
    ).select("post_id", "r.topic", "r.partition", "r.offset")
    run_into_table(with_id, f"{folder}/by_id", f"{folder}/checkpoint-by-id", ["post_id"], name="dedupe_by_id")
    no_id = posts.where(F.col("post_id").isNull()).select("topic", "partition", "offset", "post_id")
    copy_exactly_once(no_id, f"{folder}/no_id", f"{folder}/checkpoint-no-id")
    kept = change_log.read_current(
        spark, f"{folder}/by_id", ["post_id"], "post_id bigint, topic string, partition int, offset bigint"
    )
    return kept.select("topic", "partition", "offset", "post_id").unionByName(
        spark.read.parquet(f"{folder}/no_id")
    )


def windowed_mentions_watermark(
    spark: SparkSession, root: str, state_dir: str | None = None, keyword: str = "kafka",
    window: str = "1 hour", slide: str = "15 minutes", lateness: str = "2 hours",
) -> DataFrame:
    """Keyword mentions per author over sliding event-time windows of CreatedAt.

    Posts whose creation time is older than the watermark (the latest creation
    time seen minus ``lateness``) are dropped, and windows behind the watermark
    leave the state. Returns window_start, window_end, user_name, n_posts.
    """
    folder = state_dir or run_dir(spark, "windowed_mentions")
    posts = keyword_filter(live.stream_posts(spark, root), keyword).where(
        F.col("post.CreatedAt").isNotNull() & F.col("post.User.Name").isNotNull()
    ).select(F.timestamp_millis("post.CreatedAt").alias("created_at"),
             F.col("post.User.Name").alias("user_name"))
    counts = (
        posts.withWatermark("created_at", lateness)
        .groupBy(F.window("created_at", window, slide).alias("w"), "user_name")
        .agg(F.count(F.lit(1)).alias("n_posts"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "user_name", "n_posts")
    )
    key = ["window_start", "window_end", "user_name"]
    run_into_table(counts, f"{folder}/result", f"{folder}/checkpoint", key, name="windowed_mentions")
    return change_log.read_current(
        spark, f"{folder}/result", key,
        "window_start timestamp, window_end timestamp, user_name string, n_posts bigint",
    )
