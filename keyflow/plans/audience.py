"""How posts spread and how the audience moves between talks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.operators.posts import keyword_filter, with_hour_key
from keyflow.plans.posts import SCHEDULE, load_posts, load_schedule
from keyflow.sources.topics import read_table

RETWEET = "RT @[A-Za-z0-9_]+: "


def retweet_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per retweeted text: its original post, and how often, by how many, how deep and
    how long it was retweeted. Redelivered posts count once.

    Retweets and originals meet in one aggregate keyed by the text without its retweet
    marks, so a text that spreads widely is counted in part before the shuffle.
    """
    posts = load_posts(spark, root, fields=["Id", "Text", "CreatedAt", "User.Id", "User.Name"]).select(
        F.col("post.Id").alias("id"), F.col("post.Text").alias("text"), F.col("post.CreatedAt").alias("at"),
        F.col("post.User.Id").alias("author_id"), F.col("post.User.Name").alias("author"),
        F.struct("timestamp", "partition", "offset").alias("delivery"),
    ).where(F.col("id").isNotNull() & F.col("text").isNotNull())
    once = posts.groupBy("id").agg(F.min_by(F.struct("text", "at", "author_id", "author"), "delivery").alias("p"))
    root_text = F.regexp_replace("text", f"^({RETWEET})+", "")
    marks = F.left("text", F.length("text") - F.length("root_text"))
    traced = once.select("id", "p.*").withColumn("root_text", root_text).withColumn(
        "depth", F.size(F.regexp_extract_all(marks, F.lit(RETWEET), F.lit(0))))
    retweet = F.col("depth") > 0
    return traced.groupBy("root_text").agg(
        F.min_by(F.struct("id", "author"), F.when(~retweet, F.struct(F.col("at").isNull(), "at", "id"))).alias("original"),
        F.count_if(retweet).alias("n_retweets"),
        F.count_distinct(F.when(retweet, F.col("author_id"))).alias("n_authors"),
        F.max("depth").alias("max_depth"),
        F.timestamp_millis(F.min(F.when(retweet, F.col("at")))).alias("first_retweet_at"),
        F.timestamp_millis(F.max(F.when(retweet, F.col("at")))).alias("last_retweet_at"),
    ).where("n_retweets > 0").select(
        "root_text", F.col("original.id").alias("original_id"), F.col("original.author").alias("original_author"),
        "n_retweets", "n_authors", "max_depth", "first_retweet_at", "last_retweet_at")


def posts_with_talk_title(spark: SparkSession, root: str, keyword: str = "bdxio") -> DataFrame:
    """Every keyword post with the title that the schedule showed for its hour when it arrived.

    Each schedule record holds from its time to that of the key's next record. Posts look up
    these intervals, so that a busy hour isn't sorted in one task.
    """
    posts = with_hour_key(keyword_filter(load_posts(spark, root, fields=["Id", "Text", "CreatedAt"]), keyword))
    following = Window.partitionBy("talk_key").orderBy("since", "offset")
    titles = read_table(spark, root, SCHEDULE).select(
        F.col("key").cast("string").alias("talk_key"), F.col("value").cast("string").alias("talk"),
        F.col("timestamp").alias("since"), "offset",
    ).withColumn("until", F.lead("since").over(following)).drop("offset")
    shown = (F.col("hour_key") == F.col("talk_key")) & (F.col("timestamp") >= F.col("since")) & (
        F.col("until").isNull() | (F.col("timestamp") < F.col("until")))
    return posts.join(titles, shown, "left").select(
        "topic", "partition", "offset", F.col("post.Id").alias("post_id"), F.col("hour_key").alias("key"), "talk")


def talk_audience_flow(spark: SparkSession, root: str, keyword: str = "bdxio") -> DataFrame:
    """How many authors went from each talk to which next one, and their share of the first talk's authors.

    An author was at a talk if they posted the keyword in its hour.
    """
    posts = keyword_filter(load_posts(spark, root, fields=["Text", "CreatedAt", "User.Id"]), keyword)
    seen = with_hour_key(posts).select(F.col("post.User.Id").alias("author"), F.col("hour_key").alias("key"))
    visits = seen.where(F.col("author").isNotNull()).distinct().join(load_schedule(spark, root), "key").select(
        "author", F.struct(F.col("key").cast("long").alias("at"), "key", "value").alias("talk"))
    moves = visits.withColumn("next", F.lead("talk").over(Window.partitionBy("author").orderBy("talk.at")))
    counted = moves.groupBy("talk", "next").agg(F.count(F.lit(1)).alias("n_authors"))
    everyone = F.sum("n_authors").over(Window.partitionBy("talk"))
    return counted.withColumn("share", F.col("n_authors") / everyone).where(F.col("next").isNotNull()).select(
        F.col("talk.key").alias("from_key"), F.col("next.key").alias("to_key"),
        F.col("talk.value").alias("from_talk"), F.col("next.value").alias("to_talk"), "n_authors", "share")
