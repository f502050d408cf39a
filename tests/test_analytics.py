import math

import pytest

from keyflow.plans import analytics, oracles
from tests.compare import assert_same, duck, rows

CASES = [
    ("first_deliveries", analytics.dedupe_redelivered_posts),
    ("compacted_schedule", analytics.compact_schedule_topic),
    ("late_arrivals", analytics.late_arrival_report),
    ("schedule_versions", analytics.schedule_history),
    ("latest_profiles", analytics.latest_user_profiles),
    ("user_names_over_time", analytics.user_name_history),
    ("hourly_tag_trends", analytics.hashtag_trends_hourly),
    ("top_tags_per_talk", analytics.top_hashtags_per_talk),
    ("talk_activity", analytics.talk_engagement),
    ("tag_pairs", analytics.hashtag_cooccurrence),
    ("posting_sessions", analytics.user_sessions),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_name,job", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, sql_name, job):
    root = f"{data_root}/{folder}"
    assert_same(job(spark, root), duck(root, oracles.sql(sql_name)))


EXACT_AUTHORS = """
WITH p AS (SELECT json_extract_string(decode(value), '$.CreatedAt')::BIGINT AS c,
                  json_extract_string(decode(value), '$.User.Id')::BIGINT AS uid FROM post_log)
SELECT (c - ((c % 3600000) + 3600000) % 3600000)::VARCHAR, count(DISTINCT uid)
FROM p WHERE c IS NOT NULL AND uid IS NOT NULL GROUP BY 1
"""

EXACT_TAGS = """
WITH t AS (SELECT unnest(list_distinct(list_filter(
  json_extract_string(decode(value), '$.HashtagEntities[*].Text'), lambda x: x IS NOT NULL))) AS tag FROM post_log)
SELECT tag, count(*) FROM t GROUP BY 1
"""

FOLLOWERS = """
SELECT json_extract_string(decode(value), '$.User.Lang'),
       coalesce(json_extract_string(decode(value), '$.User.FollowersCount')::INTEGER, 0)
FROM post_log WHERE json_extract_string(decode(value), '$.User.Lang') IS NOT NULL
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_authors_within_five_percent(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    exact = dict(duck(root, EXACT_AUTHORS))
    got = dict(rows(analytics.approx_distinct_authors_per_hour(spark, root)))
    assert set(got) == set(exact)
    for hour, n in exact.items():
        assert abs(got[hour] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_tags_are_the_exact_top(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    exact = dict(duck(root, EXACT_TAGS))
    got = dict(rows(analytics.approx_top_hashtags(spark, root)))
    assert len(got) == min(20, len(exact))
    twentieth = sorted(exact.values(), reverse=True)[len(got) - 1]
    for tag, n in got.items():
        assert abs(n - exact[tag]) <= 0.01 * exact[tag]
    for tag, n in exact.items():
        if n > twentieth * 1.02:
            assert tag in got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_follower_quantiles_within_rank_error(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    values: dict[str, list[int]] = {}
    for lang, v in duck(root, FOLLOWERS):
        values.setdefault(lang, []).append(v)
    got = {r[0]: r for r in rows(analytics.approx_follower_quantiles(spark, root))}
    assert set(got) == set(values)
    for lang, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[lang][1] == n
        for q, reported in zip((0.5, 0.9, 0.99), got[lang][2:]):
            ranks = [i + 1 for i, v in enumerate(vs) if v == reported]
            assert ranks, "reported value must occur in the group"
            lo, hi = (q - 0.01) * n, (q + 0.01) * n
            assert any(lo - 1 <= r <= hi + 1 for r in ranks)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_sample_size_and_repeatability(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    n = duck(root, "SELECT count(*) FROM post_log")[0][0]
    for f in (0.01, 0.1, 0.5):
        a = rows(analytics.sample_posts(spark, root, f, 11))
        assert abs(len(a) - n * f) <= 4 * math.sqrt(n * f * (1 - f))
        assert a == rows(analytics.sample_posts(spark, root, f, 11))
        keys = [(r[0], r[1], r[2]) for r in a]
        assert len(keys) == len(set(keys)) or folder == "odd"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_posts_table_upsert_is_idempotent(spark, data_root, scratch, folder):
    root = f"{data_root}/{folder}"
    out = f"{scratch}/posts"
    first = rows(analytics.land_posts_table(spark, root, out))
    assert first == rows(analytics.land_posts_table(spark, root, out))
    assert_same(analytics.land_posts_table(spark, root, out), duck(root, oracles.sql("posts_by_id")))


def _brute_sessions(rows, gap=1_800_000):
    out = []
    by_user = {}
    for u, p, ts in sorted(set(rows)):
        by_user.setdefault(u, []).append((ts, p))
    for u, posts_ in by_user.items():
        posts_.sort()
        start = prev = posts_[0][0]
        ids = {posts_[0][1]}
        for ts, p in posts_[1:]:
            if ts - prev > gap:
                out.append((u, start, prev, len(ids)))
                start, ids = ts, set()
            ids.add(p)
            prev = ts
        out.append((u, start, prev, len(ids)))
    return sorted(out)


@pytest.mark.parametrize("bucket_ms", [60_000, 300_000, 3_600_000, 10**12])
def test_sessions_do_not_depend_on_the_split(spark, bucket_ms):
    """Cutting a heavy user's posts into buckets and stitching gives the same sessions
    as one pass over all of them. The posts are made up; gaps include the limit
    exactly and one millisecond over it."""
    import random

    from keyflow.operators.sessions import sessionize

    rnd = random.Random(3)
    rows, pid = [], 0
    for user in range(1, 6):
        t = 0
        for _ in range(400 if user == 1 else 30):
            t += rnd.choice([0, 1, 59_000, 1_800_000, 1_800_001, 2_400_000, 600_000])
            rows.append((user, pid, t))
            pid += 1
    rows.append((1, 0, 0))
    df = spark.createDataFrame(rows, "user_id long, post_id long, ts_ms long")
    got = sorted(tuple(r) for r in sessionize(df, bucket_ms=bucket_ms).collect())
    assert got == _brute_sessions(rows)
