"""Consumers of the enrolment topic: resuming, retries and open transactions. All records are made up."""

import datetime as dt

from keyflow import schemas
from keyflow.plans import analytics, enrolment
from keyflow.streaming.enrolment import MARKER_COLS, RECORD_COLS, _start_positions, consume_batch, decoded_records

NOW = dt.datetime(2025, 11, 13)
YEAR = (2017).to_bytes(4, "big")


def log(spark, offsets, transactional=True):
    return spark.createDataFrame(
        [(YEAR, b'{"year":2017}', "enrolments", 0, o, NOW, 1, 0, transactional) for o in offsets],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "producer_id long, producer_epoch short, transactional boolean")


def markers(spark, ends):
    return spark.createDataFrame([("enrolments", 0, o, 1, kind) for o, kind in ends],
                                 "topic string, partition int, offset long, producer_id long, marker string")


def micro_batch(spark, offsets=(), ends=()):
    records = log(spark, offsets).selectExpr(*RECORD_COLS, "'record' AS kind", "string(null) AS marker")
    return records.unionByName(markers(spark, ends).selectExpr(*MARKER_COLS, "'marker' AS kind"), allowMissingColumns=True)


def commits(spark, root, position, day):
    spark.createDataFrame(
        [("g", "enrolments", 0, position, NOW + dt.timedelta(days=day), None)],
        "group_id string, topic string, partition int, committed_offset long, committed_at timestamp, metadata string",
    ).write.mode("append").parquet(f"{root}/consumer_commits.parquet")


def offsets(df):
    return sorted(r["offset"] for r in df.collect())


def test_live_consumer_holds_open_transactions_and_repeats_batches(spark, scratch):
    commits(spark, scratch, 1, 0)
    state = f"{scratch}/state"
    start = _start_positions(spark, scratch, "g", state)
    consume_batch(micro_batch(spark, [0, 1, 2]), 0, state, start)
    assert offsets(decoded_records(spark, state)) == []
    consume_batch(micro_batch(spark, ends=[(3, "COMMIT")]), 1, state, start)
    assert offsets(decoded_records(spark, state)) == [1, 2]
    consume_batch(micro_batch(spark, ends=[(3, "COMMIT")]), 1, state, start)
    assert offsets(decoded_records(spark, state)) == [1, 2]
    commits(spark, scratch, 100, 1)  # a later commit by others doesn't move a running job
    start = _start_positions(spark, scratch, "g", state)
    consume_batch(micro_batch(spark, [4, 6], [(5, "ABORT"), (7, "COMMIT")]), 2, state, start)
    consume_batch(micro_batch(spark), 3, state, start)
    assert offsets(decoded_records(spark, state)) == [1, 2, 6]


def test_resumed_scan_returns_only_new_records(spark, scratch):
    commits(spark, scratch, 1, 0)
    topic = f"{scratch}/enrolment_log.parquet"
    log(spark, [0, 1, 2]).write.parquet(topic)
    out = f"{scratch}/out"
    assert offsets(enrolment.resumable_scan(spark, scratch, out)) == [1, 2]
    assert offsets(enrolment.resumable_scan(spark, scratch, out)) == []
    log(spark, [3]).write.mode("append").parquet(topic)
    assert offsets(enrolment.resumable_scan(spark, scratch, out)) == [3]


def test_compacting_a_topic_of_deleted_keys_gives_no_rows(spark, scratch):
    spark.createDataFrame([(b"1", None, "talk_schedule", 0, 0, NOW)], schemas.ENVELOPE).write.parquet(
        f"{scratch}/schedule_log.parquet")
    assert analytics.compact_schedule_topic(spark, scratch).collect() == []


def test_sample_does_not_depend_on_file_splits(spark, data_root):
    found = []
    for size in ("128m", "64k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append({(r["partition"], r["offset"]) for r in analytics.sample_posts(spark, f"{data_root}/sf0.01", 0.1).collect()})
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1] and found[0]


def test_publishing_twice_returns_only_the_new_records(spark, data_root, scratch):
    first = enrolment.keyed_sink(spark, f"{data_root}/sf0.001", out=scratch).count()
    again = enrolment.keyed_sink(spark, f"{data_root}/sf0.001", out=scratch)
    assert again.count() == first
    assert spark.read.parquet(f"{scratch}/topic").select("partition", "offset").distinct().count() == 2 * first
