"""Live results equal their batch counterparts across micro-batches and restarts."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from keyflow.plans import posts
from keyflow.streaming import live
from tests.compare import rows


def _split_table(src: str, dst_dir: str, name: str, parts: int) -> list[pa.Table]:
    table = pq.read_table(f"{src}/{name}.parquet").sort_by([("partition", "ascending"), ("offset", "ascending")])
    n = table.num_rows
    return [table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)]


def _append(dst_dir: str, name: str, chunk: pa.Table, step: int) -> None:
    folder = f"{dst_dir}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    pq.write_table(chunk, f"{folder}/part-{step:05d}.parquet")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_live_results_equal_batch_after_restarts(spark, data_root, scratch, folder):
    src = f"{data_root}/{folder}"
    root = f"{scratch}/topics"
    state = f"{scratch}/state"
    post_chunks = _split_table(src, root, "post_log", 3)
    sched_chunks = _split_table(src, root, "schedule_log", 3)
    for step in range(3):
        _append(root, "post_log", post_chunks[step], step)
        _append(root, "schedule_log", sched_chunks[step], step)
        mentions = live.live_mentions_per_user(spark, root, f"{state}/mentions")
        tags = live.live_hashtags_per_user(spark, root, f"{state}/tags")
        hourly = live.live_hourly_mentions(spark, root, f"{state}/hourly")
        talks = live.live_posts_per_talk(spark, root, f"{state}/talks")
        schedule = live.live_schedule_table(spark, root, f"{state}/schedule")
    assert rows(mentions) == rows(posts.mentions_per_user(spark, src, "kafka"))
    assert rows(tags) == rows(posts.hashtags_per_user(spark, src))
    assert rows(talks) == rows(posts.posts_per_talk(spark, src, "bdxio"))
    assert rows(schedule) == rows(posts.changelog(spark, src))
    from keyflow.operators import aggregates, posts as post_ops
    expected_hourly = aggregates.hourly_count(post_ops.keyword_filter(posts.load_posts(spark, src), "bdxio"))
    assert rows(hourly) == rows(expected_hourly)


HOUR = 3_600_000
BASE = 1_763_020_800_000  # a made-up conference day at 08:00 UTC, for the scenario below


def _post(i: int, hour: int) -> dict:
    value = {"Id": i, "CreatedAt": BASE + (hour - 8) * HOUR + 60_000, "Text": "live #BDXio",
             "User": {"Id": 1, "Name": "made-up author"}}
    return {"key": json.dumps({"Id": i}).encode(), "value": json.dumps(value).encode()}


def _envelope(records: list[dict], topic: str, start: int) -> pa.Table:
    ts = dt.datetime(2025, 11, 13, tzinfo=dt.timezone.utc)
    return pa.table({
        "key": pa.array([r["key"] for r in records], pa.binary()),
        "value": pa.array([r["value"] for r in records], pa.binary()),
        "topic": pa.array([topic] * len(records), pa.string()),
        "partition": pa.array([0] * len(records), pa.int32()),
        "offset": pa.array(list(range(start, start + len(records))), pa.int64()),
        "timestamp": pa.array([ts] * len(records), pa.timestamp("us", tz="UTC")),
    })


def _change(hour: int, title: str | None) -> dict:
    return {"key": str(BASE + (hour - 8) * HOUR).encode(), "value": None if title is None else title.encode()}


def test_talk_join_follows_renames_deletes_and_late_posts(spark, scratch):
    """Each step adds posts and schedule changes, then restarts the job from its
    checkpoint; the visible rows follow every rename, delete and late post."""
    steps = [
        ([8, 8, 9], [(8, "A"), (10, "C")], {(8, "A", 2)}),
        ([], [(9, "B")], {(8, "A", 2), (9, "B", 1)}),
        ([], [(8, "A2")], {(8, "A2", 2), (9, "B", 1)}),
        ([10, 8], [], {(8, "A2", 3), (9, "B", 1), (10, "C", 1)}),
        ([], [(9, None)], {(8, "A2", 3), (10, "C", 1)}),
        ([9], [], {(8, "A2", 3), (10, "C", 1)}),
        ([], [(9, "B2")], {(8, "A2", 3), (9, "B2", 2), (10, "C", 1)}),
    ]
    root, state = f"{scratch}/topics", f"{scratch}/talks"
    n_posts = n_changes = 0
    for step, (hours, changes, expected) in enumerate(steps):
        if hours:
            recs = [_post(n_posts + i, h) for i, h in enumerate(hours)]
            _append(root, "post_log", _envelope(recs, "posts_json", n_posts), step)
            n_posts += len(recs)
        if changes:
            recs = [_change(h, t) for h, t in changes]
            _append(root, "schedule_log", _envelope(recs, "talk_schedule", n_changes), step)
            n_changes += len(recs)
        result = live.live_posts_per_talk(spark, root, state)
        got = {((int(r["key"]) - BASE) // HOUR + 8, r["talk"], r["n_posts"]) for r in result.collect()}
        assert got == expected, f"step {step + 1}"


def test_fan_out_feeds_the_same_results_as_batch(spark, data_root, scratch):
    from keyflow.sinks import change_log
    from keyflow.streaming import pipes

    src = f"{data_root}/sf0.01"
    folder = f"{scratch}/fan"
    counts = {r["output"]: r["n_rows"] for r in pipes.stream_fan_out(spark, src, folder, num_rows=1).collect()}
    mentions = change_log.read_current(spark, f"{folder}/mentions/result", ["user_name"], live.MENTIONS_SCHEMA)
    tags = change_log.read_current(spark, f"{folder}/hashtags/result", ["user_name"], live.HASHTAGS_SCHEMA)
    talks = change_log.read_current(spark, f"{folder}/talks/result", ["key"], live.TALKS_SCHEMA)
    assert rows(mentions) == rows(posts.mentions_per_user(spark, src, "kafka"))
    assert rows(tags) == rows(posts.hashtags_per_user(spark, src))
    assert rows(talks) == rows(posts.posts_per_talk(spark, src, "bdxio"))
    assert counts["talks"] == len(rows(talks)) and counts["console"] == pq.read_table(f"{src}/post_log.parquet").num_rows


def test_printing_holds_no_batch_in_memory(spark, scratch, monkeypatch, capsys):
    from keyflow.streaming import pipes

    held = []
    persist = type(spark.range(1)).persist
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *level: held.append(df.columns) or persist(df, *level))
    root = f"{scratch}/topics"
    _append(root, "post_log", _envelope([_post(i, 9) for i in range(3)], "posts_json", 0), 0)
    _append(root, "schedule_log", _envelope([{"key": str(BASE + HOUR).encode(), "value": b"made-up talk"}], "schedule", 0), 0)
    assert pipes.print_posts(spark, root, f"{scratch}/print").count() == 3
    counts = {r["output"]: r["n_rows"] for r in pipes.stream_fan_out(spark, root, f"{scratch}/fan").collect()}
    assert counts == {"mentions": 0, "hashtags": 0, "talks": 1, "console": 3}
    assert capsys.readouterr().out.count("made-up author") == 6  # each post once by either job
    assert not held


def test_replay_rebuilds_the_same_tables(spark, data_root, scratch):
    from keyflow.streaming import pipes
    from keyflow.streaming.serving import live_listings

    src = f"{data_root}/sf0.01"
    base = f"{scratch}/live"
    first = rows(pipes.replay_stream_results(spark, src, base))
    generation = pipes.current_generation(spark, base)
    second = rows(pipes.replay_stream_results(spark, src, base))
    assert first == second == rows(posts.posts_per_talk(spark, src, "bdxio"))
    rebuilt = pipes.current_generation(spark, base)
    assert rebuilt != generation and pipes.retired_generations(spark, base) == [generation]
    with pytest.raises(ValueError):
        live.live_posts_per_talk(spark, src, f"{generation}/talks")
    assert rows(live.live_posts_per_talk(spark, src, f"{rebuilt}/talks")) == second
    assert live_listings(spark, src, rebuilt).where("listing = 'talks'").count() == len(second)


def test_watermark_windows_count_and_drop_late_posts(spark, scratch):
    from keyflow.streaming import pipes

    root, state = f"{scratch}/topics", f"{scratch}/windows"
    minute = 60_000
    t0 = 1_763_020_800_000  # made-up posts on a made-up day
    early = [{"Id": i, "CreatedAt": t0 + i * minute, "Text": "kafka", "User": {"Name": "a"}} for i in range(3)]
    _append(root, "post_log", _envelope([{"key": b"k", "value": json.dumps(p).encode()} for p in early], "posts_json", 0), 0)
    pipes.windowed_mentions_watermark(spark, root, state)
    later = [{"Id": 10, "CreatedAt": t0 + 5 * 60 * minute, "Text": "KAFKA", "User": {"Name": "a"}}]
    _append(root, "post_log", _envelope([{"key": b"k", "value": json.dumps(p).encode()} for p in later], "posts_json", 3), 1)
    pipes.windowed_mentions_watermark(spark, root, state)
    late = [{"Id": 11, "CreatedAt": t0 + minute, "Text": "kafka", "User": {"Name": "a"}}]
    _append(root, "post_log", _envelope([{"key": b"k", "value": json.dumps(p).encode()} for p in late], "posts_json", 4), 2)
    result = pipes.windowed_mentions_watermark(spark, root, state)
    got = {(r["window_start"].isoformat(), r["n_posts"]) for r in result.collect()}
    # Windows of one hour sliding by 15 minutes: the first three posts fall into four
    # windows; the late post is behind the watermark and changes nothing.
    assert ("2025-11-13T07:15:00", 3) in got and ("2025-11-13T08:00:00", 3) in got
    assert ("2025-11-13T13:00:00", 1) in got
    assert all(n <= 3 for _, n in got)


def test_live_result_is_readable_while_the_job_runs(spark, data_root, scratch):
    src = f"{data_root}/sf0.01"
    root, state = f"{scratch}/topics", f"{scratch}/running"
    chunks = _split_table(src, root, "post_log", 2)
    sched = _split_table(src, root, "schedule_log", 1)
    _append(root, "post_log", chunks[0], 0)
    _append(root, "schedule_log", sched[0], 0)
    query = live.start_live(spark, root, "talks", state, every="1 second")
    try:
        query.processAllAvailable()
        partial = rows(live.read_live(spark, root, "talks", state))
        _append(root, "post_log", chunks[1], 1)
        query.processAllAvailable()
        final = rows(live.read_live(spark, root, "talks", state))
    finally:
        query.stop()
    assert final == rows(posts.posts_per_talk(spark, src, "bdxio"))
    assert partial != final


def test_live_job_failing_mid_batch_recovers_exactly_once(spark, data_root, scratch, monkeypatch):
    """A micro-batch that dies after writing part of its rows, before its commit,
    is invisible; the restarted job redoes it and the result equals batch."""
    from pyspark.sql import functions as F

    from keyflow.sinks import change_log

    src = f"{data_root}/sf0.01"
    root, state = f"{scratch}/topics", f"{scratch}/talks"
    posts_chunks = _split_table(src, root, "post_log", 2)
    sched = _split_table(src, root, "schedule_log", 1)
    _append(root, "schedule_log", sched[0], 0)
    _append(root, "post_log", posts_chunks[0], 0)
    live.live_posts_per_talk(spark, root, state)

    original = change_log.write_batch
    failed = []

    def flaky(batch, batch_id, result_root):
        if batch_id >= 1 and not failed:
            failed.append(batch_id)
            batch.limit(3).withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(
                f"{result_root}/data/attempt={batch_id:012d}-partial"
            )
            raise RuntimeError("injected failure")  # made up for the test
        return original(batch, batch_id, result_root)

    monkeypatch.setattr(change_log, "write_batch", flaky)
    _append(root, "post_log", posts_chunks[1], 1)
    with pytest.raises(Exception):
        live.live_posts_per_talk(spark, root, state)
    assert failed
    after_failure = rows(live.read_talk_view(spark, state))
    result = live.live_posts_per_talk(spark, root, state)
    assert rows(result) == rows(posts.posts_per_talk(spark, src, "bdxio"))
    assert after_failure != rows(result)
