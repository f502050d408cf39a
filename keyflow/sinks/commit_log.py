"""Tables whose units become visible all at once, through a commit log.

A writer puts each attempt's rows under ``data/attempt=<id>`` and only then appends
one commit row per unit it wrote (for example a source file or a micro-batch) to
``_commits``. Readers see, per unit, the rows of its latest committed attempt. So:

* a failed attempt leaves no visible rows (it has no commit);
* a retried attempt replaces the earlier one instead of adding to it;
* a unit's rows appear together, since its commit row is written after them.

This relies only on a plain Parquet write becoming visible when its job commits,
which holds on HDFS and on object stores with a committing output format.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.sinks.files import exists


def new_attempt() -> str:
    return f"a{uuid.uuid4().hex}"  # never read as a number


def publish(df: DataFrame, root: str, units: list[str], attempt: str | None = None) -> str:
    """Write ``df`` as one attempt and commit every unit it holds. Returns the attempt."""
    spark = df.sparkSession
    attempt = attempt or new_attempt()
    path = f"{root}/data/attempt={attempt}"
    df.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path).select(*units).distinct()
    (
        written.withColumn("attempt", F.lit(attempt))
        .withColumn("committed_at", F.current_timestamp())
        .coalesce(1)
        .write.mode("append")
        .parquet(f"{root}/_commits")
    )
    return attempt


def read_published(spark: SparkSession, root: str, units: list[str], schema=None) -> DataFrame:
    """Rows of the latest committed attempt of every unit."""
    if not exists(spark, f"{root}/_commits"):
        if schema is None:
            raise FileNotFoundError(f"nothing committed under {root}")
        return spark.createDataFrame([], schema)
    commits = spark.read.parquet(f"{root}/_commits")
    latest = commits.groupBy(*units).agg(
        F.max_by("attempt", F.struct("committed_at", "attempt")).alias("attempt")
    )
    data = spark.read.option("basePath", f"{root}/data").parquet(f"{root}/data")
    cond = [data[u].eqNullSafe(latest[u]) for u in units] + [data["attempt"] == latest["attempt"]]
    return data.join(latest, cond, "left_semi").drop("attempt")
