"""Grouped aggregates over decoded posts.

All are single hash aggregates with partial (map-side) aggregation, so a hot key —
one author writing a large share of posts — costs one small buffer per task
rather than one task holding all its rows. They run unchanged on streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.posts import keyword_filter, tag_uses, with_hour_key


def count_by_key(posts: DataFrame) -> DataFrame:
    """Every record per author display name, exactly as stored; no null group."""
    return (
        posts.select(F.col("post.User.Name").alias("user_name"))
        .where(F.col("user_name").isNotNull())
        .groupBy("user_name")
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )


def mentions_per_user(posts: DataFrame, keyword: str = "kafka") -> DataFrame:
    """Keyword posts per author display name; every delivery counts."""
    return count_by_key(keyword_filter(posts, keyword))


def hashtags_per_user(posts: DataFrame) -> DataFrame:
    """Distinct hashtag texts per author name, sorted by code point."""
    return (
        tag_uses(posts.where(F.col("post.User.Name").isNotNull()))
        .groupBy(F.col("post.User.Name").alias("user_name"))
        .agg(F.array_sort(F.collect_set("tag")).alias("hashtags"))
        .withColumn("n_hashtags", F.size("hashtags"))
    )


def distinct_names_per_user(posts: DataFrame) -> DataFrame:
    """Distinct display names seen per user id, sorted by code point."""
    return (
        posts.select(F.col("post.User.Id").alias("user_id"), F.col("post.User.Name").alias("name"))
        .where(F.col("user_id").isNotNull() & F.col("name").isNotNull())
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_set("name")).alias("names"))
        .withColumn("n_names", F.size("names"))
    )


def hourly_count(posts: DataFrame) -> DataFrame:
    """Records per UTC hour of CreatedAt."""
    return with_hour_key(posts).groupBy("hour_key").agg(F.count(F.lit(1)).alias("n_posts"))


def hashtag_usage_per_user(posts: DataFrame) -> DataFrame:
    """Uses of each hashtag per author name; repeats and redeliveries each count."""
    return (
        tag_uses(posts.where(F.col("post.User.Name").isNotNull()))
        .groupBy(F.col("post.User.Name").alias("user_name"), "tag")
        .agg(F.count(F.lit(1)).alias("n_uses"))
    )
