"""Listings answered from the live results, without reading the posts again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.codecs import millis_key_to_datetime
from keyflow.operators import listing
from keyflow.operators.ordering import first_n
from keyflow.session import run_dir
from keyflow.streaming import live


def live_listings(spark: SparkSession, root: str, state_dir: str, count: int | None = None) -> DataFrame:
    """The mention counts, hashtag sets and talk labels as of each job's last finished micro-batch.

    The jobs keep their state in ``state_dir``/mentions, /hashtags and /talks and may be running
    (see ``live.start_live``). ``count`` limits each listing: None lists all, zero or less none.
    """
    def read(result: str) -> DataFrame:
        return live.read_live(spark, root, result, f"{state_dir}/{result}")

    tweets = listing.list_user_counts(read("mentions"), count).select(
        F.lit("tweets").alias("listing"), F.col("user_name").alias("entry"), "position", "n_posts")
    hashtags = listing.list_user_hashtags(read("hashtags"), count).select(
        F.lit("hashtags").alias("listing"), F.col("user_name").alias("entry"), "position", "hashtags")
    talks = first_n(read("talks"), [F.col("key")], count).select(
        F.lit("talks").alias("listing"), F.col("key").alias("entry"),
        millis_key_to_datetime("key").alias("starts_at"), "label")
    return tweets.unionByName(hashtags, allowMissingColumns=True).unionByName(talks, allowMissingColumns=True)


def serve_live_results(spark: SparkSession, root: str, state_dir: str | None = None,
                       count: int | None = None) -> DataFrame:
    """Bring the three live results up to date and list them; the same ``state_dir`` resumes."""
    folder = state_dir or run_dir(spark, "live_listings")
    live.live_mentions_per_user(spark, root, f"{folder}/mentions")
    live.live_hashtags_per_user(spark, root, f"{folder}/hashtags")
    live.live_posts_per_talk(spark, root, f"{folder}/talks")
    return live_listings(spark, root, folder, count)
