"""Per-record operators over decoded posts.

Every function takes envelope rows with a decoded ``post`` column (see
``keyflow.functions.posts.with_posts``) and returns a DataFrame; the same code
serves batch and streaming inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.posts import contains_keyword, hour_key


def keyword_filter(posts: DataFrame, keyword: str = "kafka") -> DataFrame:
    """Posts whose text contains ``keyword``, ignoring case; hashtags are not searched."""
    return posts.where(contains_keyword(F.col("post.Text"), keyword))


def keyword_posts(posts: DataFrame, keyword: str = "kafka") -> DataFrame:
    """keyword_filter as rows: topic, partition, offset, post_id, text."""
    return keyword_filter(posts, keyword).select(
        "topic", "partition", "offset",
        F.col("post.Id").alias("post_id"), F.col("post.Text").alias("text"),
    )


def rekey(posts: DataFrame) -> DataFrame:
    """Replace each record's key with its author display name; value unchanged."""
    return posts.select(
        "topic", "partition", "offset", F.col("post.User.Name").alias("key"), "value"
    )


def explode_hashtags(posts: DataFrame) -> DataFrame:
    """One row per hashtag entity, in list order, keyed by author name.

    An empty or missing list gives no rows (``posexplode``, not ``_outer``).
    """
    return posts.select(
        "topic", "partition", "offset",
        F.col("post.User.Name").alias("user_name"),
        F.posexplode("post.HashtagEntities").alias("position", "h"),
    ).select(
        "topic", "partition", "offset", "position", "user_name",
        F.col("h.Text").alias("tag"),
        F.coalesce("h.Start", F.lit(0)).alias("tag_start"),
        F.coalesce("h.End", F.lit(0)).alias("tag_end"),
    )


def with_hour_key(posts: DataFrame) -> DataFrame:
    """Posts with CreatedAt present, plus created_at_ms and hour_key."""
    return (
        posts.where(F.col("post.CreatedAt").isNotNull())
        .withColumn("created_at_ms", F.col("post.CreatedAt"))
        .withColumn("hour_key", hour_key("created_at_ms"))
    )


def tag_uses(posts: DataFrame) -> DataFrame:
    """One row per hashtag entity with a non-null text: post columns plus ``tag``."""
    return posts.withColumn("tag", F.explode("post.HashtagEntities.Text")).where(
        F.col("tag").isNotNull()
    )


def post_tags(posts: DataFrame) -> DataFrame:
    """One row per (record, distinct non-null tag) of the record."""
    return posts.withColumn(
        "tag", F.explode(F.array_distinct(F.filter("post.HashtagEntities.Text", lambda t: t.isNotNull())))
    )
