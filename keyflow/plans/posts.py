"""Batch jobs over the post feed and the talk schedule.

Each job takes a session and the folder holding the topic tables and returns a
DataFrame; nothing is collected to the driver. Posts are decoded once per job with
the fixed post schema, and Catalyst prunes the decoder to the fields a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.codecs import millis_key_to_datetime
from keyflow.functions.posts import with_defaults, with_posts
from keyflow.operators import aggregates, listing, posts as post_ops, talks
from keyflow.session import use_utc
from keyflow.sources.changelog import changelog_table
from keyflow.sources.topics import read_table

POSTS = "post_log"
SCHEDULE = "schedule_log"


def load_posts(spark: SparkSession, root: str, fail_fast: bool = False,
               fields: list[str] | None = None) -> DataFrame:
    """Post records with the decoded post as ``post``, limited to ``fields``."""
    use_utc(spark)
    return with_posts(read_table(spark, root, POSTS), fail_fast, fields)


def load_schedule(spark: SparkSession, root: str) -> DataFrame:
    """The current talk schedule: key, value (title)."""
    use_utc(spark)
    return changelog_table(read_table(spark, root, SCHEDULE))


def posts_per_talk(spark: SparkSession, root: str, keyword: str = "bdxio") -> DataFrame:
    """Keyword posts in each talk's starting hour, labelled with the talk title."""
    return talks.posts_per_talk(load_posts(spark, root, fields=["Text", "CreatedAt"]), load_schedule(spark, root), keyword)


def table_join(spark: SparkSession, root: str, keyword: str = "bdxio") -> DataFrame:
    """Hourly keyword post counts joined one-to-one with the current schedule."""
    hourly = aggregates.hourly_count(post_ops.keyword_filter(load_posts(spark, root, fields=["Text", "CreatedAt"]), keyword))
    return talks.table_join(hourly, load_schedule(spark, root))


def talk_label(spark: SparkSession, root: str, keyword: str = "bdxio") -> DataFrame:
    """Each matched talk's display label."""
    joined = table_join(spark, root, keyword)
    return joined.select("key", talks.talk_label("talk", "n_posts").alias("label"))


def mentions_per_user(spark: SparkSession, root: str, keyword: str = "kafka") -> DataFrame:
    """Posts whose text contains ``keyword`` (any case), per author display name."""
    return aggregates.mentions_per_user(load_posts(spark, root, fields=["Text", "User.Name"]), keyword)


def hashtags_per_user(spark: SparkSession, root: str) -> DataFrame:
    """The distinct hashtags (case-sensitive, sorted) each author display name has used."""
    return aggregates.hashtags_per_user(load_posts(spark, root, fields=["User.Name", "HashtagEntities"]))


def count_by_key(spark: SparkSession, root: str) -> DataFrame:
    """All post records per author display name, redeliveries included."""
    return aggregates.count_by_key(load_posts(spark, root, fields=["User.Name"]))


def distinct_set_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The distinct display names seen for each user id, sorted."""
    return aggregates.distinct_names_per_user(load_posts(spark, root, fields=["User.Id", "User.Name"]))


def hourly_count(spark: SparkSession, root: str) -> DataFrame:
    """Post records per UTC hour of their creation time."""
    return aggregates.hourly_count(load_posts(spark, root, fields=["CreatedAt"]))


def hour_key(spark: SparkSession, root: str) -> DataFrame:
    """Each post record's creation time and its UTC hour key."""
    return post_ops.with_hour_key(load_posts(spark, root, fields=["CreatedAt"])).select(
        "topic", "partition", "offset", "created_at_ms", "hour_key"
    )


def keyword_filter(spark: SparkSession, root: str, keyword: str = "kafka") -> DataFrame:
    """Post records whose text contains ``keyword``, ignoring case."""
    return post_ops.keyword_posts(load_posts(spark, root, fields=["Id", "Text"]), keyword)


def rekey(spark: SparkSession, root: str) -> DataFrame:
    """Post records re-keyed by author display name, value unchanged."""
    return post_ops.rekey(load_posts(spark, root, fields=["User.Name"]))


def explode_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """One row per hashtag entity of each post, in list order, keyed by author."""
    return post_ops.explode_hashtags(load_posts(spark, root, fields=["User.Name", "HashtagEntities"]))


def hashtag_usage_per_user(spark: SparkSession, root: str) -> DataFrame:
    """How often each author display name used each hashtag."""
    return aggregates.hashtag_usage_per_user(load_posts(spark, root, fields=["User.Name", "HashtagEntities"]))


def changelog(spark: SparkSession, root: str) -> DataFrame:
    """The schedule topic read as a table: latest title per key, deletes applied."""
    return load_schedule(spark, root)


def key_to_datetime(spark: SparkSession, root: str) -> DataFrame:
    """Each current schedule key as a UTC date-time in whole seconds."""
    return load_schedule(spark, root).select("key", millis_key_to_datetime("key").alias("starts_at"))


def list_user_counts(spark: SparkSession, root: str, count: int | None = None) -> DataFrame:
    """Mention counts: the first ``count`` authors by name, sorted by count ascending."""
    return listing.list_user_counts(mentions_per_user(spark, root, "kafka"), count)


def list_user_hashtags(spark: SparkSession, root: str, count: int | None = None) -> DataFrame:
    """Hashtag sets: the first ``count`` authors by name, sorted by set size descending."""
    return listing.list_user_hashtags(hashtags_per_user(spark, root), count)


def list_talks(spark: SparkSession, root: str, count: int | None = None) -> DataFrame:
    """Talk labels: the first ``count`` talk keys, each as a UTC date-time."""
    return listing.list_talks(posts_per_talk(spark, root, "bdxio"), count)


def decode_strict(spark: SparkSession, root: str) -> DataFrame:
    """Every post decoded with the model's defaults; a value that is not JSON fails
    the job. Columns: topic, partition, offset, post."""
    posts = load_posts(spark, root, fail_fast=True)
    return posts.select("topic", "partition", "offset", with_defaults(F.col("post")).alias("post"))


def json_encode(spark: SparkSession, root: str) -> DataFrame:
    """Decoded posts encoded back to JSON with every field, nulls written as null."""
    return decode_strict(spark, root).select(
        "topic", "partition", "offset",
        F.to_json("post", {"ignoreNullFields": "false"}).alias("json"),
    )


def print_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows a console print of the post stream shows: the record key as text and
    the post re-encoded with defaults applied."""
    posts = load_posts(spark, root)
    return posts.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"),
        F.to_json(with_defaults(F.col("post")), {"ignoreNullFields": "false"}).alias("value"),
    )
