"""Live results kept current as posts and schedule changes stream in.

Each job reads its topics as streams from the earliest records, keeps its state
in the checkpoint, and writes changed rows per micro-batch into a change-log
result table (``keyflow.sinks.change_log``) that can be read while it runs. The
same DataFrame operators as the batch jobs compute the results, so once the input
is drained a live result equals its batch counterpart.

A job's folder holds ``checkpoint/`` and ``result/``. Passing the same folder
again resumes the job; a new folder starts it from the beginning of the topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow import schemas
from keyflow.functions.posts import hour_key, with_posts
from keyflow.operators import aggregates
from keyflow.operators.posts import keyword_filter
from keyflow.operators.talks import talk_label
from keyflow.session import run_dir, use_utc
from keyflow.sinks import change_log
from keyflow.sources.topics import stream_table
from keyflow.streaming.runner import run_into_table

MENTIONS_SCHEMA = "user_name string, n_posts bigint"
HASHTAGS_SCHEMA = "user_name string, hashtags array<string>, n_hashtags int"
HOURLY_SCHEMA = "hour_key string, n_posts bigint"
TALKS_SCHEMA = "key string, talk string, n_posts bigint, label string"
SCHEDULE_SCHEMA = "key string, value string"


def stream_posts(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    use_utc(spark)
    return with_posts(stream_table(spark, root, "post_log", schemas.ENVELOPE, max_files))


def mentions_stream(posts: DataFrame, keyword: str = "kafka") -> DataFrame:
    return aggregates.mentions_per_user(posts, keyword)


def hashtags_stream(posts: DataFrame) -> DataFrame:
    return aggregates.hashtags_per_user(posts)


def hourly_mentions_stream(posts: DataFrame, keyword: str = "bdxio") -> DataFrame:
    return aggregates.hourly_count(keyword_filter(posts, keyword))


def schedule_changes(schedule_log: DataFrame) -> DataFrame:
    """Schedule records as (key, value, ord) changes."""
    return schedule_log.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.struct("offset", "timestamp", "partition").alias("ord"),
    )


def schedule_stream(schedule_log: DataFrame) -> DataFrame:
    """Latest value per key; a null value marks a deleted key (a tombstone)."""
    latest = schedule_changes(schedule_log).groupBy("key").agg(
        F.max_by(F.struct("value"), "ord").alias("v")
    )
    return latest.select("key", F.col("v.value").alias("value"),
                         F.col("v.value").isNull().alias(change_log.TOMBSTONE))


def talks_stream(posts: DataFrame, schedule_log: DataFrame, keyword: str = "bdxio") -> DataFrame:
    """The talk join as one aggregate over both inputs.

    Keyword posts contribute (hour key, marker 1) and schedule records contribute
    (key, title, position). Per key the post count is count(marker) and the title
    the latest change, so a rename, a delete or a re-insert alone revises the row,
    and a late post always updates its hour. Keys without posts or without a live
    title are written as tombstones so that they leave the result.
    """
    post_rows = keyword_filter(posts, keyword).where(F.col("post.CreatedAt").isNotNull()).select(
        hour_key("post.CreatedAt").alias("key"),
        F.lit(1).alias("marker"),
        F.lit(None).cast("string").alias("value"),
        F.lit(None).cast("struct<offset:bigint,timestamp:timestamp,partition:int>").alias("ord"),
    )
    changes = schedule_changes(schedule_log).select(
        "key", F.lit(None).cast("int").alias("marker"), "value", "ord"
    )
    agg = post_rows.unionByName(changes).groupBy("key").agg(
        F.count("marker").alias("n_posts"),
        F.max_by(F.struct("value"), "ord").alias("v"),
    )
    talk = F.col("v.value")
    return agg.select(
        "key", talk.alias("talk"), "n_posts", talk_label(talk, F.col("n_posts")).alias("label"),
        (~((F.col("n_posts") > 0) & talk.isNotNull())).alias(change_log.TOMBSTONE),
    )


def _job_dir(spark: SparkSession, job: str, state_dir: str | None) -> str:
    return state_dir or run_dir(spark, job)


def _run(stream: DataFrame, folder: str, name: str, key: str) -> None:
    run_into_table(stream, f"{folder}/result", f"{folder}/checkpoint", [key], name=name)


def live_mentions_per_user(spark: SparkSession, root: str, state_dir: str | None = None,
                           keyword: str = "kafka") -> DataFrame:
    """Keyword mention count per author, kept current; returns the result table."""
    folder = _job_dir(spark, "live_mentions", state_dir)
    _run(mentions_stream(stream_posts(spark, root), keyword), folder, "live_mentions", "user_name")
    return change_log.read_current(spark, f"{folder}/result", ["user_name"], MENTIONS_SCHEMA)


def live_hashtags_per_user(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Each author's distinct hashtags, kept current; returns the result table."""
    folder = _job_dir(spark, "live_hashtags", state_dir)
    _run(hashtags_stream(stream_posts(spark, root)), folder, "live_hashtags", "user_name")
    return change_log.read_current(spark, f"{folder}/result", ["user_name"], HASHTAGS_SCHEMA)


def live_hourly_mentions(spark: SparkSession, root: str, state_dir: str | None = None,
                         keyword: str = "bdxio") -> DataFrame:
    """Keyword posts per creation hour, kept current, late posts included."""
    folder = _job_dir(spark, "live_hourly", state_dir)
    _run(hourly_mentions_stream(stream_posts(spark, root), keyword), folder, "live_hourly", "hour_key")
    return change_log.read_current(spark, f"{folder}/result", ["hour_key"], HOURLY_SCHEMA)


def live_posts_per_talk(spark: SparkSession, root: str, state_dir: str | None = None,
                        keyword: str = "bdxio") -> DataFrame:
    """Keyword posts per talk hour joined to the live schedule, kept current."""
    folder = _job_dir(spark, "live_talks", state_dir)
    schedule = stream_table(spark, root, "schedule_log")
    _run(talks_stream(stream_posts(spark, root), schedule, keyword), folder, "live_talks", "key")
    return change_log.read_current(spark, f"{folder}/result", ["key"], TALKS_SCHEMA)


def live_schedule_table(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """The current talk schedule, kept current with tombstones for deleted keys."""
    use_utc(spark)
    folder = _job_dir(spark, "live_schedule", state_dir)
    _run(schedule_stream(stream_table(spark, root, "schedule_log")), folder, "live_schedule", "key")
    return change_log.read_current(spark, f"{folder}/result", ["key"], SCHEDULE_SCHEMA)


def materialized_view(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """The talk result as its change-log table, read back: per key the row of the
    latest finished batch, tombstones dropped."""
    folder = _job_dir(spark, "talk_view", state_dir)
    live_posts_per_talk(spark, root, folder)
    return read_talk_view(spark, folder)


def read_talk_view(spark: SparkSession, folder: str) -> DataFrame:
    return change_log.read_current(spark, f"{folder}/result", ["key"], TALKS_SCHEMA)


def exactly_once_talks(spark: SparkSession, root: str, state_dir: str | None = None,
                       restarts: int = 2) -> DataFrame:
    """Run the live talk job, then restart it from its checkpoint ``restarts``
    times; each input record still affects the result exactly once, so the
    result equals one uninterrupted run."""
    folder = _job_dir(spark, "talks_exactly_once", state_dir)
    result = live_posts_per_talk(spark, root, folder)
    for _ in range(restarts):
        result = live_posts_per_talk(spark, root, folder)
    return result


def compact_result_tables(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Bring the live talk result up to date, snapshot its change-log table, and
    read the current state from the snapshot: key, talk, n_posts, label.

    Run periodically on a long-lived job folder (``state_dir``) to bound what a
    read has to merge; the running query keeps writing on top of the snapshot.
    """
    folder = _job_dir(spark, "live_talks", state_dir)
    live_posts_per_talk(spark, root, folder)
    change_log.compact(spark, f"{folder}/result", ["key"])
    return change_log.read_current(spark, f"{folder}/result", ["key"], TALKS_SCHEMA)


def _live_streams(spark: SparkSession, root: str) -> dict:
    return {
        "mentions": (lambda: mentions_stream(stream_posts(spark, root)), ["user_name"], MENTIONS_SCHEMA),
        "hashtags": (lambda: hashtags_stream(stream_posts(spark, root)), ["user_name"], HASHTAGS_SCHEMA),
        "hourly": (lambda: hourly_mentions_stream(stream_posts(spark, root)), ["hour_key"], HOURLY_SCHEMA),
        "talks": (lambda: talks_stream(stream_posts(spark, root), stream_table(spark, root, "schedule_log")),
                  ["key"], TALKS_SCHEMA),
        "schedule": (lambda: schedule_stream(stream_table(spark, root, "schedule_log")), ["key"],
                     SCHEDULE_SCHEMA),
    }


def start_live(spark: SparkSession, root: str, result: str, state_dir: str,
               every: str = "10 seconds"):
    """Start a live job that keeps running: ``result`` is one of mentions,
    hashtags, hourly, talks or schedule. Returns the running query; read the
    result at any time with ``read_live``."""
    build, key, _ = _live_streams(spark, root)[result]
    return run_into_table(build(), f"{state_dir}/result", f"{state_dir}/checkpoint", key,
                          until_caught_up=False, name=f"live_{result}", every=every)


def read_live(spark: SparkSession, root: str, result: str, state_dir: str) -> DataFrame:
    """The current rows of a live result, as of its last finished micro-batch."""
    _, key, schema = _live_streams(spark, root)[result]
    return change_log.read_current(spark, f"{state_dir}/result", key, schema)
