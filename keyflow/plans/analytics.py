"""Analytics over the post feed and the schedule beyond the live results.

Every job is a declarative DataFrame plan: aggregates use partial aggregation, so
a hot author or tag costs one buffer per task, and windows only run over groups
whose size is bounded (tags within an hour, versions of a schedule key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.posts import contains_keyword, hour_key
from keyflow.operators.history import versions
from keyflow.operators.posts import post_tags, with_hour_key
from keyflow.operators.sessions import sessionize
from keyflow.plans.posts import load_posts, load_schedule
from keyflow.session import run_dir, use_utc
from keyflow.sinks.versioned import upsert
from keyflow.sources.changelog import latest_per_key
from keyflow.sources.topics import read_table

ENVELOPE = ["topic", "partition", "offset", "key", "value", "timestamp"]


def dedupe_redelivered_posts(spark: SparkSession, root: str) -> DataFrame:
    """Keep the first delivery of every identical (key, value) pair.

    One aggregate keyed by the record bytes; ``min_by`` keeps the earliest
    delivery (timestamp, then partition, then offset) with partial aggregation.
    """
    use_utc(spark)
    log = read_table(spark, root, "post_log")
    first = log.groupBy("key", "value").agg(
        F.min_by(F.struct("topic", "partition", "offset", "timestamp"),
                 F.struct("timestamp", "partition", "offset")).alias("r")
    )
    return first.select("r.topic", "r.partition", "r.offset", "key", "value", "r.timestamp")


def compact_schedule_topic(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Compact the schedule changelog to its latest record per key, without deletes,
    keeping positions, and write it as a topic table."""
    use_utc(spark)
    out = out or f"{run_dir(spark, 'compact_schedule')}/topic"
    log = read_table(spark, root, "schedule_log")
    latest = latest_per_key(log).where(F.col("value").isNotNull())
    latest.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        "topic", "partition", "offset", "timestamp",
    ).write.mode("overwrite").partitionBy("partition").parquet(out)
    compacted = spark.read.schema(log.schema).parquet(out)
    return compacted.select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        "partition", "offset", "timestamp",
    )


def late_arrival_report(spark: SparkSession, root: str, lateness_ms: int = 3_600_000) -> DataFrame:
    """Per creation hour: posts, posts more than ``lateness_ms`` late, largest delay."""
    posts = with_hour_key(load_posts(spark, root, fields=["CreatedAt"])).withColumn(
        "delay_ms", F.unix_millis("timestamp") - F.col("created_at_ms")
    )
    return posts.groupBy("hour_key").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("delay_ms") > lateness_ms).alias("n_late"),
        F.max("delay_ms").alias("max_delay_ms"),
    )


def schedule_history(spark: SparkSession, root: str) -> DataFrame:
    """The version history of each schedule key, deletions included."""
    use_utc(spark)
    log = read_table(spark, root, "schedule_log")
    return versions(log.select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        "offset", "timestamp",
    ))


def latest_user_profiles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One current profile per user id, upserted into a profile table.

    The profile of the post with the greatest CreatedAt wins (ties: greater post
    id, then later log time). An upsert merges the new winners with the table's
    current rows by the same rule and rewrites the parts of the table that change.
    """
    posts = load_posts(spark, root, fields=["User", "CreatedAt", "Id"]).where(
        F.col("post.User.Id").isNotNull() & F.col("post.CreatedAt").isNotNull()
    )
    u = F.col("post.User")
    candidates = posts.select(
        u["Id"].alias("user_id"),
        F.struct(
            u["Name"].alias("user_name"), u["ScreenName"].alias("screen_name"),
            F.coalesce(u["FollowersCount"], F.lit(0)).alias("followers_count"),
            F.coalesce(u["FriendsCount"], F.lit(0)).alias("friends_count"),
            u["Lang"].alias("lang"), F.coalesce(u["Verified"], F.lit(False)).alias("verified"),
            F.timestamp_millis(F.col("post.CreatedAt")).alias("last_post_at"),
        ).alias("profile"),
        F.struct(F.col("post.CreatedAt").alias("c"), F.col("post.Id").alias("i"),
                 F.col("timestamp").alias("t")).alias("ord"),
    )
    out = out or f"{run_dir(spark, 'user_profiles')}/profiles"
    merged = upsert(
        spark, candidates, out, key=["user_id"], order="ord", payload="profile",
    )
    return merged.select("user_id", "profile.*")


def user_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Every display name each user id posted under, with first and last use."""
    posts = load_posts(spark, root, fields=["User.Id", "User.Name", "CreatedAt"]).where(
        F.col("post.User.Id").isNotNull() & F.col("post.User.Name").isNotNull()
        & F.col("post.CreatedAt").isNotNull()
    )
    return posts.groupBy(
        F.col("post.User.Id").alias("user_id"), F.col("post.User.Name").alias("user_name")
    ).agg(
        F.timestamp_millis(F.min("post.CreatedAt")).alias("first_seen"),
        F.timestamp_millis(F.max("post.CreatedAt")).alias("last_seen"),
        F.count(F.lit(1)).alias("n_posts"),
    )


def _in_talks(posts: DataFrame, schedule: DataFrame) -> DataFrame:
    """The posts of hours in which a talk starts."""
    return posts.join(schedule.select(F.col("key").alias("hour_key")), "hour_key", "left_semi")


def _hour_tag_counts(spark: SparkSession, root: str, schedule: DataFrame | None = None) -> DataFrame:
    """Posts carrying each tag per hour key, of the scheduled hours if given; a tag repeated in a post counts once."""
    posts = with_hour_key(load_posts(spark, root, fields=["CreatedAt", "HashtagEntities"]))
    return post_tags(_in_talks(posts, schedule) if schedule else posts).groupBy("hour_key", "tag").agg(
        F.count(F.lit(1)).alias("n_posts")
    )


def hashtag_trends_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Posts carrying each hashtag per creation hour, dense-ranked within the hour.

    Only the distinct counts of an hour are ranked, of which there are few however many tags it has.
    """
    counts = _hour_tag_counts(spark, root)
    w = Window.partitionBy("hour_key").orderBy(F.col("n_posts").desc())
    ranks = counts.select("hour_key", "n_posts").distinct().withColumn("rank", F.row_number().over(w).cast("int"))
    return counts.join(ranks, ["hour_key", "n_posts"]).select("hour_key", "tag", "n_posts", "rank")


def top_hashtags_per_talk(spark: SparkSession, root: str, top: int = 3) -> DataFrame:
    """The ``top`` most used tags in each live talk's hour (all posts)."""
    schedule = load_schedule(spark, root)
    counts = _hour_tag_counts(spark, root, schedule)
    talks = counts.join(schedule.withColumnRenamed("key", "hour_key"), "hour_key").select(
        F.col("hour_key").alias("key"), F.col("value").alias("talk"), "tag", "n_posts"
    )
    w = Window.partitionBy("key").orderBy(F.col("n_posts").desc(), F.col("tag"))
    return talks.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)


def talk_engagement(spark: SparkSession, root: str, keyword: str = "bdxio") -> DataFrame:
    """Posts, keyword posts, distinct authors and retweets in each live talk's hour."""
    posts = with_hour_key(load_posts(spark, root, fields=["CreatedAt", "Text", "User.Id", "Retweet"]))
    schedule = load_schedule(spark, root)
    hourly = _in_talks(posts, schedule).groupBy("hour_key").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(contains_keyword(F.col("post.Text"), keyword)).alias("n_keyword_posts"),
        F.countDistinct("post.User.Id").alias("n_authors"),
        F.count_if(F.coalesce(F.col("post.Retweet"), F.lit(False))).alias("n_retweets"),
    )
    return hourly.join(schedule.withColumnRenamed("key", "hour_key"), "hour_key").select(
        F.col("hour_key").alias("key"), F.col("value").alias("talk"),
        "n_posts", "n_keyword_posts", "n_authors", "n_retweets",
    )


def approx_distinct_authors_per_hour(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct author ids per hour (1% standard error)."""
    posts = with_hour_key(load_posts(spark, root, fields=["CreatedAt", "User.Id"])).where(F.col("post.User.Id").isNotNull())
    return posts.groupBy("hour_key").agg(
        F.approx_count_distinct("post.User.Id", rsd).cast("double").alias("approx_authors")
    )


def approx_top_hashtags(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The ``top`` tags carried by the most posts.

    The per-tag count is a partially aggregated group-by whose state is one counter
    per distinct tag per task, so it is exact at no more cost than a sketch; the
    top rows come from a bounded top-k (TakeOrderedAndProject).
    """
    counts = post_tags(load_posts(spark, root, fields=["HashtagEntities"])).groupBy("tag").agg(
        F.count(F.lit(1)).cast("double").alias("approx_posts")
    )
    return counts.orderBy(F.col("approx_posts").desc(), F.col("tag")).limit(top)


def approx_follower_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Follower-count quantiles per profile language (rank error 1/accuracy)."""
    posts = load_posts(spark, root, fields=["User.Lang", "User.FollowersCount"]).where(F.col("post.User.Lang").isNotNull())
    followers = F.coalesce(F.col("post.User.FollowersCount"), F.lit(0))
    q = F.percentile_approx(followers, [0.5, 0.9, 0.99], accuracy)
    return posts.groupBy(F.col("post.User.Lang").alias("lang")).agg(
        F.count(F.lit(1)).alias("n_posts"), q.alias("q")
    ).select("lang", "n_posts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
             F.col("q")[2].alias("p99"))


def sample_posts(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A Bernoulli sample of post records, chosen by a hash of their position and the seed:
    the same seed and input give the same rows, however the files are split."""
    use_utc(spark)
    steps = 1 << 53
    draw = F.pmod(F.xxhash64("topic", "partition", "offset", F.lit(seed)), F.lit(steps)) / steps
    return read_table(spark, root, "post_log").select(*ENVELOPE).where(draw < fraction)


def hashtag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Records carrying each unordered pair of distinct tags.

    Pairs are formed inside each record from its own sorted tag set, then counted
    with one partially aggregated group-by.
    """
    posts = load_posts(spark, root, fields=["HashtagEntities"])
    tags = F.array_sort(F.array_distinct(F.filter("post.HashtagEntities.Text", lambda t: t.isNotNull())))
    pairs = F.flatten(F.transform(
        tags,
        lambda a, i: F.transform(F.slice(tags, i + 2, F.greatest(F.size(tags) - i - 1, F.lit(0))),
                                 lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))),
    ))
    return posts.select(F.explode(pairs).alias("p")).groupBy("p.tag_a", "p.tag_b").agg(
        F.count(F.lit(1)).alias("n_posts")
    )


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per user, sessions of posts separated by gaps of more than thirty minutes."""
    posts = load_posts(spark, root, fields=["User.Id", "Id", "CreatedAt"]).select(
        F.col("post.User.Id").alias("user_id"), F.col("post.Id").alias("post_id"),
        F.col("post.CreatedAt").alias("ts_ms"),
    ).where(F.col("user_id").isNotNull() & F.col("post_id").isNotNull() & F.col("ts_ms").isNotNull())
    sessions = sessionize(posts.dropDuplicates(["user_id", "post_id", "ts_ms"]))
    return sessions.select(
        "user_id", F.timestamp_millis("session_start").alias("session_start"),
        F.timestamp_millis("session_end").alias("session_end"), "n_posts",
    )


def land_posts_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decode the post feed and upsert it into a table with one row per post id,
    partitioned by creation day.

    When deliveries of one id differ, the one with the latest log time wins (ties:
    higher partition, then offset). Each run merges its posts with the table by the same rule and
    rewrites only the days that change, so rerunning on the same input writes nothing.
    """
    posts = load_posts(
        spark, root, fields=["Id", "CreatedAt", "User.Id", "User.Name", "Text", "HashtagEntities",
                             "Retweet", "FavoriteCount"],
    ).where(F.col("post.Id").isNotNull())
    created = F.timestamp_millis("post.CreatedAt")
    rows = posts.select(
        F.col("post.Id").alias("post_id"),
        F.struct(
            created.alias("created_at"),
            F.to_date(created).alias("day"),
            F.col("post.User.Id").alias("user_id"),
            F.col("post.User.Name").alias("user_name"),
            F.col("post.Text").alias("text"),
            F.filter(F.coalesce("post.HashtagEntities.Text", F.array().cast("array<string>")),
                     lambda t: t.isNotNull()).alias("hashtags"),
            F.coalesce("post.Retweet", F.lit(False)).alias("retweet"),
            F.coalesce("post.FavoriteCount", F.lit(0)).alias("favorite_count"),
        ).alias("row"),
        F.struct("timestamp", "partition", "offset").alias("ord"),
    )
    out = out or f"{run_dir(spark, 'posts_table')}/posts"
    merged = upsert(spark, rows, out, key=["post_id"], order="ord", payload="row", partition_by="day")
    return merged.select("post_id", "row.*")
