"""Result listings: take the first rows in key order, then sort them.

The limit applies before the sort, so these are not top-k reports: an author with
a large count but a late key may be left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.codecs import millis_key_to_datetime
from keyflow.operators.ordering import first_n, global_position


def list_user_counts(counts: DataFrame, count: int | None = None) -> DataFrame:
    """First ``count`` authors by name, then ordered by n_posts ascending."""
    kept = first_n(counts, [F.col("user_name")], count)
    return global_position(kept, [F.col("n_posts"), F.col("user_name")]).select(
        F.col("position").cast("int"), "user_name", "n_posts"
    )


def list_user_hashtags(sets: DataFrame, count: int | None = None) -> DataFrame:
    """First ``count`` authors by name, then ordered by set size descending."""
    kept = first_n(sets, [F.col("user_name")], count)
    return global_position(kept, [F.col("n_hashtags").desc(), F.col("user_name")]).select(
        F.col("position").cast("int"), "user_name", "hashtags", "n_hashtags"
    )


def list_talks(talks: DataFrame, count: int | None = None) -> DataFrame:
    """First ``count`` talks by key; each key as a UTC date-time. Unordered."""
    kept = first_n(talks, [F.col("key")], count)
    return kept.select(millis_key_to_datetime("key").alias("starts_at"), "label")
