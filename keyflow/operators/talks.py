"""Joining hourly post counts to the talk schedule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.aggregates import hourly_count
from keyflow.operators.posts import keyword_filter

LABEL_SEPARATOR = ", nombre de tweets = "  # the label text between title and count


def talk_label(talk: Column | str, n_posts: Column | str) -> Column:
    """``<talk>, nombre de tweets = <n_posts>``."""
    talk = F.col(talk) if isinstance(talk, str) else talk
    n_posts = F.col(n_posts) if isinstance(n_posts, str) else n_posts
    return F.concat(talk, F.lit(LABEL_SEPARATOR), n_posts.cast("string"))


def table_join(hourly: DataFrame, schedule: DataFrame) -> DataFrame:
    """Inner one-to-one join of hourly counts (hour_key, n_posts) with the current
    schedule (key, value) on exact key text: key, n_posts, talk.

    Both sides hold at most one row per key. The schedule is a bounded table and the
    hourly side one row per hour, so AQE broadcasts whichever side measures under the
    broadcast threshold at run time and sort-merges otherwise.
    """
    return hourly.join(schedule, hourly["hour_key"] == schedule["key"], "inner").select(
        schedule["key"], hourly["n_posts"], schedule["value"].alias("talk")
    )


def posts_per_talk(posts: DataFrame, schedule: DataFrame, keyword: str = "bdxio") -> DataFrame:
    """Keyword posts in each talk's starting hour, labelled: key, talk, n_posts, label."""
    joined = table_join(hourly_count(keyword_filter(posts, keyword)), schedule)
    return joined.select("key", "talk", "n_posts", talk_label("talk", "n_posts").alias("label"))
