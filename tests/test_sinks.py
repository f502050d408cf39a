"""Streams read every record once across restarts; sinks stay whole under failures."""

import os

import pytest
from pyspark.sql import functions as F

from keyflow.plans import enrolment, oracles, posts
from keyflow.sinks import change_log, commit_log, versioned
from keyflow.streaming import pipes
from tests.compare import assert_same, duck, rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_scan_reads_every_record_once_across_restarts(spark, data_root, scratch, folder):
    root = f"{data_root}/{folder}"
    state = f"{scratch}/scan"
    pipes.stream_scan(spark, root, state)
    result = pipes.stream_scan(spark, root, state)
    assert_same(result, duck(root, oracles.sql("all_post_records")))
    copy = f"{scratch}/copy"
    pipes.idempotent_sink(spark, root, copy)
    again = pipes.idempotent_sink(spark, root, copy)
    assert again.count() == duck(root, "SELECT count(*) FROM post_log")[0][0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_dedupe_keeps_earliest_delivery(spark, data_root, scratch, folder):
    root = f"{data_root}/{folder}"
    assert_same(pipes.stream_dedupe_posts(spark, root, f"{scratch}/d"), duck(root, oracles.sql("first_post_per_id")))


def test_printed_rows_equal_the_batch_encoding(spark, data_root, scratch):
    root = f"{data_root}/sf0.01"
    assert rows(pipes.print_posts(spark, root, f"{scratch}/p", num_rows=2)) == rows(posts.print_rows(spark, root))


def test_failed_publish_leaves_nothing_and_retry_adds_no_duplicates(spark, data_root, scratch):
    root = f"{data_root}/sf0.01"
    out = f"{scratch}/atomic"
    records = enrolment.good_records(spark, root).select("source_file", "line_number", "key", "value")
    failing = records.withColumn(
        "value", F.when(F.col("line_number") == 300, F.raise_error(F.lit("injected failure"))).otherwise(F.col("value"))
    )
    with pytest.raises(Exception):
        commit_log.publish(failing, out, ["source_file"])
    empty = commit_log.read_published(spark, out, ["source_file"], records.schema)
    assert empty.count() == 0
    commit_log.publish(records, out, ["source_file"])
    commit_log.publish(records, out, ["source_file"])
    assert rows(commit_log.read_published(spark, out, ["source_file"])) == rows(records)


def test_change_log_hides_failed_batches_and_replaces_retried_ones(spark, scratch):
    root = f"{scratch}/changes"
    schema = "k string, n bigint"
    b0 = spark.createDataFrame([("a", 1), ("b", 1)], schema).withColumn(change_log.TOMBSTONE, F.lit(False))
    change_log.write_batch(b0, 0, root)
    bad = spark.createDataFrame([("a", 5)], schema).withColumn(
        change_log.TOMBSTONE, F.raise_error(F.lit("injected failure")).cast("boolean"))
    with pytest.raises(Exception):
        change_log.write_batch(bad, 1, root)
    assert rows(change_log.read_current(spark, root, ["k"], schema)) == [("a", 1), ("b", 1)]
    retry = spark.createDataFrame([("a", 2), ("b", None)], schema).withColumn(
        change_log.TOMBSTONE, F.col("n").isNull())
    change_log.write_batch(retry, 1, root)
    change_log.write_batch(retry, 1, root)
    assert rows(change_log.read_current(spark, root, ["k"], schema)) == [("a", 2)]


def test_compaction_keeps_the_state_and_later_batches(spark, scratch):
    root = f"{scratch}/compacted"
    schema = "k string, n bigint"

    def batch(rows_, i):
        df = spark.createDataFrame(rows_, schema).withColumn(change_log.TOMBSTONE, F.col("n").isNull())
        change_log.write_batch(df, i, root)

    batch([("a", 1), ("b", 1), ("c", 1)], 0)
    batch([("a", 2), ("c", None)], 1)
    assert change_log.compact(spark, root, ["k"]) == 1
    assert rows(change_log.read_current(spark, root, ["k"], schema)) == [("a", 2), ("b", 1)]
    batch([("c", 5), ("b", None)], 2)
    batch([("a", 2), ("c", None)], 1)  # a late retry of a batch the snapshot covers
    assert rows(change_log.read_current(spark, root, ["k"], schema)) == [("a", 2), ("c", 5)]
    assert change_log.compact(spark, root, ["k"]) == 2
    assert change_log.compact(spark, root, ["k"]) == 2
    assert rows(change_log.read_current(spark, root, ["k"], schema)) == [("a", 2), ("c", 5)]
    assert change_log.committed_rows(spark, root).count() == 2
    batch([("a", 3)], 3)
    opened = {f.split("attempt=")[1][:12] for f in change_log.committed_rows(spark, root).inputFiles()}
    assert opened == {f"{2:012d}", f"{3:012d}"}  # the snapshot and the batch after it


def test_only_changed_rows_are_written(spark, scratch):
    root, schema = f"{scratch}/changed", "k string, n bigint"

    def write(rows_, i):
        df = spark.createDataFrame(rows_, schema).withColumn(change_log.TOMBSTONE, F.col("n").isNull())
        change_log.write_batch(change_log.changed_rows(df, i, root, ["k"]), i, root)
        return rows(change_log.committed_rows(spark, root).where(f"batch_id = {i}").select("k", "n"))

    assert write([("a", 1), (None, 1), ("gone", None)], 0) == [("a", 1), (None, 1)]
    assert write([("a", 1), (None, 2), ("never", None)], 1) == [(None, 2)]
    assert write([("a", None), (None, 2)], 2) == [("a", None)]
    assert write([("a", None), (None, 2)], 2) == [("a", None)]  # a retry writes the same rows again
    assert rows(change_log.read_current(spark, root, ["k"], schema)) == [(None, 2)]


@pytest.mark.parametrize("by", ["day", None])
def test_upserts_rewrite_only_the_parts_that_change(spark, scratch, by):
    root = f"{scratch}/table"

    def merge(rows_):
        df = spark.createDataFrame(rows_, "id long, row struct<day: string, v: int>, ord struct<t: int>")
        return rows(versioned.upsert(spark, df, root, ["id"], "ord", "row", by, parts=4).select("id", "row.*"))

    assert merge([(i, (f"d{i % 3}", 0), (1,)) for i in range(9)] + [(9, (None, 0), (1,))]) == [
        *((i, f"d{i % 3}", 0) for i in range(9)), (9, None, 0)]
    before = versioned.current_parts(spark, root)
    merge([(i, (f"d{i % 3}", 7), (1,)) for i in range(9)])  # nothing newer
    assert versioned.current_parts(spark, root) == before and len(os.listdir(f"{root}/data")) == 1
    merged = merge([(1, ("d1", 5), (2,)), (10, ("d1", 5), (1,)), (4, ("d1", 5), (0,))])
    after = versioned.current_parts(spark, root)
    assert (1, "d1", 5) in merged and (10, "d1", 5) in merged and (4, "d1", 0) in merged and len(merged) == 11
    changed = {p for p in after if after[p] != before.get(p)}
    assert changed == {"d1"} if by else len(changed) <= 2
    if by:
        moved = merge([(0, ("d2", 1), (2,))])  # leaves its old part
        assert (0, "d2", 1) in moved and len(moved) == 11
        assert {p for p in after if after[p] != versioned.current_parts(spark, root)[p]} == {"d0", "d2"}
