"""Distributed numbering keeps every row, also over many partitions."""

import random

from pyspark.sql import functions as F

from keyflow.operators.ordering import global_position, position_within


def wide_rows(spark, n):
    """Rows whose wide value makes adaptive execution keep several partitions."""
    return spark.range(n).select(
        F.xxhash64("id").alias("key"), F.when(F.col("id") % 3 > 0, F.lit("hot")).alias("group"),
        F.repeat(F.sha2(F.col("id").cast("string"), 256), 8).alias("value"),
    )


def test_global_positions_have_no_gaps(spark):
    got = global_position(wide_rows(spark, 300_000), [F.col("key")])
    assert got.agg(F.count("*"), F.countDistinct("position"), F.min("position"), F.max("position")).first() \
        == (300_000, 300_000, 1, 300_000)


def test_positions_within_groups_have_no_gaps(spark):
    got = position_within(wide_rows(spark, 300_000), ["group"], [F.col("key")])
    sizes = {r["group"]: tuple(r)[1:] for r in got.groupBy("group").agg(
        F.count("*"), F.countDistinct("position"), F.max("position")).collect()}
    assert sizes == {"hot": (200_000,) * 3, None: (100_000,) * 3}


def test_versions_of_one_hot_key_are_found_by_several_tasks(spark):
    from keyflow.operators.history import versions

    rng, log = random.Random(2), []
    for i in range(3000):  # made-up titles; nine tenths of the changes are of one key
        log.append(("hot" if i % 10 else f"k{i % 7}", rng.choice(["a", "b", None]), i, i))
    want, last = {}, {}
    for key, value, offset, at in log:
        if key not in last or last[key] != value:
            want.setdefault(key, []).append((value, at))
        last[key] = value
    changes = spark.createDataFrame(log, "key string, value string, offset long, timestamp long").repartition(8)
    got = {(r.key, r.version): (r.title, r.valid_from, r.valid_to, r.is_current) for r in versions(changes).collect()}
    assert got == {(key, i + 1): (*runs[i], runs[i + 1][1] if i + 1 < len(runs) else None, i + 1 == len(runs))
                   for key, runs in want.items() for i in range(len(runs))}
