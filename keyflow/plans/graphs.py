"""Graph and learning jobs over the post feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.graph import connected_components, pagerank
from keyflow.operators.learning import language_classifier, recommend_unused
from keyflow.plans.posts import load_posts

# A handle: '@' and a maximal non-empty run of ASCII letters, digits and '_'.
HANDLE_PATTERN = r"@([A-Za-z0-9_]+)"


def mention_graph(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of the @-mention graph: lower-cased screen names and handles,
    distinct edges, no self-edges."""
    posts = load_posts(spark, root, fields=["User.ScreenName", "Text"]).where(
        F.col("post.User.ScreenName").isNotNull() & F.col("post.Text").isNotNull()
    ).select(
        F.lower("post.User.ScreenName").alias("src"),
        F.regexp_extract_all("post.Text", F.lit(HANDLE_PATTERN), 1).alias("handles"),
    )
    edges = posts.select("src", F.explode("handles").alias("dst")).select(
        "src", F.lower("dst").alias("dst")
    ).where(F.col("src") != F.col("dst")).distinct()
    nodes = posts.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    return nodes, edges


def mention_rank(spark: SparkSession, root: str, tol: float = 1e-10) -> DataFrame:
    """PageRank of users in the @-mention graph."""
    nodes, edges = mention_graph(spark, root)
    ranks = pagerank(nodes, edges, tol=tol)
    return ranks.select(F.col("id").alias("handle"), "rank", "in_degree", "out_degree")


def hashtag_communities(spark: SparkSession, root: str) -> DataFrame:
    """Connected communities of tags that appear together in posts."""
    posts = load_posts(spark, root, fields=["HashtagEntities"])
    tags = posts.select(
        F.array_sort(F.array_distinct(F.filter("post.HashtagEntities.Text", lambda t: t.isNotNull()))).alias("tags")
    ).where(F.size("tags") > 0)
    nodes = tags.select(F.explode("tags").alias("id")).distinct()
    # Linking each tag of a post to the post's smallest tag connects the same
    # components as linking every pair, with one edge per tag instead of a pair.
    edges = tags.where(F.size("tags") > 1).select(
        F.col("tags")[0].alias("src"), F.explode(F.slice("tags", 2, F.size("tags"))).alias("dst")
    ).distinct()
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("community_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("tag"), F.col("component").alias("community"), "community_size"
    )


def post_language_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predict the author's profile language from the post text.

    Examples are distinct post ids with text and language; ids divisible by 5 are
    held out for scoring, the rest train the model.
    """
    posts = load_posts(spark, root, fields=["Id", "Text", "User.Lang"]).where(
        F.col("post.Id").isNotNull() & F.col("post.Text").isNotNull() & F.col("post.User.Lang").isNotNull()
    )
    examples = posts.groupBy(F.col("post.Id").alias("post_id")).agg(
        F.min_by(F.struct(F.col("post.Text").alias("text"), F.col("post.User.Lang").alias("lang")),
                 F.struct("partition", "offset")).alias("e")
    ).select("post_id", "e.text", "e.lang")
    test = examples.where(F.col("post_id") % 5 == 0)
    train = examples.where(F.col("post_id") % 5 != 0)
    return language_classifier(train, test)


def hashtag_recommendation(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Hashtags each author has not used yet, ranked by an implicit-feedback ALS model
    of the author-hashtag usage counts: user_name, tag, score, rank."""
    posts = load_posts(spark, root, fields=["User.Name", "HashtagEntities"]).where(F.col("post.User.Name").isNotNull())
    usage = posts.select(
        F.col("post.User.Name").alias("user"), F.explode("post.HashtagEntities.Text").alias("item")
    ).where(F.col("item").isNotNull()).groupBy("user", "item").agg(F.count(F.lit(1)).alias("n"))
    recs = recommend_unused(usage, k)
    return recs.select(F.col("user").alias("user_name"), F.col("item").alias("tag"), "score", "rank")
