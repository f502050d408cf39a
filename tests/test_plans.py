"""Physical plans stay in the JVM and never funnel unbounded input into one partition."""

import pytest

from keyflow.plans import analytics, enrolment, posts

JOBS = [
    posts.posts_per_talk, posts.mentions_per_user, posts.hashtags_per_user, posts.count_by_key,
    posts.hourly_count, posts.list_talks,
    posts.changelog, posts.distinct_set_by_key, posts.hashtag_usage_per_user,
    enrolment.csv_scan, enrolment.typed_projection, enrolment.committed_scan, enrolment.consumer_lag,
    enrolment.topic_partition_summary, enrolment.envelope_roundtrip, enrolment.json_encode_non_empty,
    analytics.dedupe_redelivered_posts, analytics.late_arrival_report, analytics.schedule_history,
    analytics.user_name_history, analytics.hashtag_trends_hourly, analytics.top_hashtags_per_talk,
    analytics.talk_engagement, analytics.approx_distinct_authors_per_hour, analytics.approx_follower_quantiles,
    analytics.hashtag_cooccurrence, analytics.user_sessions,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_is_jvm_only_and_partitioned(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.01"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("job", [posts.list_user_counts, posts.list_user_hashtags])
def test_listing_positions_use_one_row_per_partition(spark, data_root, job):
    """Positions come from range partitions plus a prefix sum over their row
    counts; that prefix sum, one row per partition, is the only single-partition
    step."""
    plan = _plan(job(spark, f"{data_root}/sf0.01"))
    assert "EvalPython" not in plan
    lines = plan.split("\n")
    singles = [i for i, line in enumerate(lines) if "SinglePartition" in line]
    assert len(singles) == 1
    below = "\n".join(lines[singles[0]:])
    assert "HashAggregate(keys=[_part" in below


def test_scan_reads_only_the_value_column(spark, data_root):
    plan = _plan(posts.mentions_per_user(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<value:binary>" in plan


def test_scale_settings_fill_only_unset_keys(spark):
    from keyflow.session import configure_for_scale

    spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    applied = configure_for_scale(spark)
    assert "spark.sql.files.maxPartitionBytes" not in applied
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "128m"
    spark.conf.set("spark.sql.shuffle.partitions", "8")
