"""Allow or block URLs by rules on host suffixes and path prefixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The part between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ASCII_UPPER, ASCII_LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat_ws("?", host, path), 256)  # neither part can hold a question mark


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """Give every page the verdict of the longest rule that fits its URL.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits its host and
    all subdomains where the URL's path starts with the rule's. Each URL is expanded into
    the host suffixes and path prefixes that some rule could name; these meet the rules on
    the first four bytes of their SHA-256 digests, and the full digests confirm a match.
    Of rules of equal length, block wins. Returns the id column, ``host``, ``path``, ``rule``
    (null where none fits) and ``verdict`` (then ``default``), one row per input row.

    A null URL, or one without ``://``, has an empty host and path. Repeated rows stay
    repeated; other columns of ``pages`` are ignored.
    """
    rules = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
    lengths = rules.agg(
        F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(0)).alias("labels"),
        F.array_sort(F.collect_set(F.length("path"))).alias("paths"),
    ).first()
    keyed = (
        rules.select(
            _digest(F.col("host"), F.col("path")).alias("full"),
            F.struct(
                F.length(F.concat("host", "path")).alias("length"),
                (F.col("verdict") == "block").alias("blocks"),
                F.concat("host", "path").alias("rule"),
                F.col("verdict"),
            ).alias("found"),
        )
        .groupBy(F.substring("full", 1, 8).alias("short"))
        .agg(F.collect_set(F.struct("full", "found")).alias("rules"))
    )
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(lengths.labels, 1)))),
        lambda n: F.array_join(F.slice(labels, -n, n), "."),
    )
    prefixes = F.transform(
        F.filter(F.lit(lengths.paths).cast("array<int>"), lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n),
    )
    names = F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: _digest(s, p))))
    found = F.filter("rules", lambda r: r["full"] == F.col("digest"))
    return (
        pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
        .select(id_col, "host", "path", F.posexplode_outer(names).alias("nth", "digest"))
        .withColumn("short", F.substring("digest", 1, 8))
        .join(keyed, "short", "left")
        .groupBy(id_col, "host", "path")
        .agg(
            F.max(F.array_max(F.transform(found, lambda r: r["found"]))).alias("best"),
            F.count_if(F.coalesce("nth", F.lit(0)) == 0).alias("copies"),
        )
        .select(
            id_col, "host", "path", F.col("best.rule").alias("rule"),
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
            F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
        )
        .drop("copy")
    )
