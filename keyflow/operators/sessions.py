"""Gap-based sessions per user, split so that no user's posts go to one task.

Posts are first cut into sessions inside (user, time bucket) groups. A group's
local sessions are then stitched across bucket borders: consecutive local
sessions of a user join when the gap between them is within the limit. A user
has at most (time span / bucket) + (time span / gap) local sessions, so the
stitching window stays small even for a user who writes a large share of all
posts, and the bucket bounds how many of one user's posts meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_MS = 1_800_000
BUCKET_MS = 300_000


def sessionize(posts: DataFrame, gap_ms: int = GAP_MS, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """``posts`` has user_id, post_id and ts_ms (epoch milliseconds).

    A new session starts when the gap from the previous post exceeds ``gap_ms``.
    Returns user_id, session_start, session_end (epoch ms) and n_posts (distinct
    post ids).
    """
    p = posts.withColumn("bucket", F.floor(F.col("ts_ms") / bucket_ms))
    w = Window.partitionBy("user_id", "bucket").orderBy("ts_ms")
    p = p.withColumn(
        "local",
        F.sum(
            F.when(F.col("ts_ms") - F.lag("ts_ms").over(w) > gap_ms, 1).otherwise(0)
        ).over(w.rowsBetween(Window.unboundedPreceding, 0)),
    )
    local = p.groupBy("user_id", "bucket", "local").agg(
        F.min("ts_ms").alias("l_start"), F.max("ts_ms").alias("l_end")
    )
    u = Window.partitionBy("user_id").orderBy("l_start", "bucket", "local")
    stitched = local.withColumn(
        "new", F.when(F.col("l_start") - F.lag("l_end").over(u) > gap_ms, 1).otherwise(0)
    ).withColumn("sid", F.sum("new").over(u.rowsBetween(Window.unboundedPreceding, 0)))
    stitched = stitched.withColumn(
        "session_start", F.min("l_start").over(Window.partitionBy("user_id", "sid"))
    ).withColumn("session_end", F.max("l_end").over(Window.partitionBy("user_id", "sid")))
    mapping = stitched.select("user_id", "bucket", "local", "session_start", "session_end")
    return (
        p.join(mapping, ["user_id", "bucket", "local"])
        .groupBy("user_id", "session_start", "session_end")
        .agg(F.countDistinct("post_id").alias("n_posts"))
    )
