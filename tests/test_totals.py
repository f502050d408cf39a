"""Endless enrolment ingest: totals equal the files' lines over several micro-batches, restarts and retries."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyflow.plans import oracles
from keyflow.streaming import totals
from tests.compare import assert_same, duck, rows


def add_lines(src, root, step, steps=3):
    table = pq.read_table(f"{src}/enrolment_csv.parquet")
    os.makedirs(f"{root}/enrolment_csv.parquet", exist_ok=True)
    at = [i * table.num_rows // steps for i in (step, step + 1)]
    pq.write_table(table.slice(at[0], at[1] - at[0]), f"{root}/enrolment_csv.parquet/part-{step}.parquet")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_totals_survive_restarts_and_retried_batches(spark, data_root, scratch, folder, monkeypatch):
    src, root, state = f"{data_root}/{folder}", f"{scratch}/files", f"{scratch}/state"
    original, failed = totals.rename, []

    def fail_once_before_and_once_after(spark, staged, published):
        failed.append(published)
        if len(failed) == 3:
            original(spark, staged, published)
        if len(failed) in (2, 3):
            raise RuntimeError("injected failure")  # made up for the test
        return original(spark, staged, published)

    monkeypatch.setattr(totals, "rename", fail_once_before_and_once_after)
    for step in range(3):
        add_lines(src, root, step)
        for _ in range(3):
            try:
                result = totals.live_enrolment_totals(spark, root, state)
                break
            except Exception as error:
                assert "injected failure" in str(error)
    assert len(failed) == 4  # a first try of each step, and one retry; the other retry found its records published
    assert_same(result, duck(src, oracles.sql("student_totals")))
    topic = spark.read.parquet(f"{state}/enrolments.parquet")
    ends = topic.groupBy("partition").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("offset").alias("d"), F.max("offset").alias("m"))
    assert all(r.n == r.d == r.m + 1 for r in ends.collect())
    rejected = duck(src, oracles.sql("enrolment_rejects"))
    assert spark.read.parquet(f"{state}/rejects").count() == len(rejected)


def test_totals_are_readable_while_both_queries_run(spark, data_root, scratch):
    src, root, state = f"{data_root}/sf0.01", f"{scratch}/files", f"{scratch}/state"
    add_lines(src, root, 0, 2)
    seen = []
    publisher, consumer = totals.start_publisher(spark, root, state, "0 seconds"), totals.start_totals(spark, state, "0 seconds")
    try:
        for step in (1, None):
            publisher.processAllAvailable()
            consumer.processAllAvailable()
            seen.append(rows(totals.read_totals(spark, state)))
            if step:
                add_lines(src, root, step, 2)
    finally:
        publisher.stop(), consumer.stop()
    assert 0 < sum(r[4] for r in seen[0]) < sum(r[4] for r in seen[1])
    assert_same(totals.read_totals(spark, state), duck(src, oracles.sql("student_totals")))
