import pytest

from keyflow.plans import audience, oracles, posts
from keyflow.streaming.serving import live_listings, serve_live_results
from tests.compare import assert_same, duck, rows

CASES = [
    ("retweets", audience.retweet_spread),
    ("titles_on_arrival", audience.posts_with_talk_title),
    ("audience_moves", audience.talk_audience_flow),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_name,job", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, sql_name, job):
    root = f"{data_root}/{folder}"
    assert_same(job(spark, root), duck(root, oracles.sql(sql_name)))


def test_live_listings_equal_the_batch_listings(spark, data_root, scratch):
    root = f"{data_root}/sf0.01"
    served = serve_live_results(spark, root, scratch)
    tweets = served.where("listing = 'tweets'").select("position", "entry", "n_posts")
    hashtags = served.where("listing = 'hashtags'").selectExpr("position", "entry", "hashtags", "size(hashtags) AS n_hashtags")
    assert rows(tweets) == rows(posts.list_user_counts(spark, root))
    assert rows(hashtags) == rows(posts.list_user_hashtags(spark, root))
    assert rows(served.where("listing = 'talks'").select("starts_at", "label")) == rows(posts.list_talks(spark, root))
    assert live_listings(spark, root, scratch, 2).count() == 6
    assert live_listings(spark, root, scratch, 0).count() == 0
