"""Models learned with Spark ML from post data."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF, IDF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.ordering import global_position


def language_classifier(train: DataFrame, test: DataFrame, num_features: int = 1 << 16) -> DataFrame:
    """Multinomial naive Bayes over TF-IDF of words and word pairs of the text.

    ``train`` and ``test`` have post_id, text and lang. Returns post_id, lang,
    predicted_lang (always a training label) and confidence (the posterior of the
    predicted label).
    """
    indexer = StringIndexer(inputCol="lang", outputCol="label", handleInvalid="keep")
    tokens = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}#@]+", toLowercase=True)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    tf_words = HashingTF(inputCol="words", outputCol="tf_words", numFeatures=num_features)
    tf_pairs = HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=num_features)
    assemble = VectorAssembler(inputCols=["tf_words", "tf_pairs"], outputCol="tf")
    idf = IDF(inputCol="tf", outputCol="features")
    nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.5)
    model = Pipeline(stages=[indexer, tokens, pairs, tf_words, tf_pairs, assemble, idf, nb]).fit(train)
    labels = model.stages[0].labels
    scored = model.transform(test.withColumn("lang_in", F.col("lang")))
    to_lang = IndexToString(inputCol="prediction", outputCol="predicted_lang", labels=labels)
    return to_lang.transform(scored).select(
        "post_id", F.col("lang_in").alias("lang"), "predicted_lang",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def recommend_unused(usage: DataFrame, k: int = 10, rank: int = 16, max_iter: int = 10,
                     reg: float = 0.05, alpha: float = 10.0, seed: int = 17) -> DataFrame:
    """Top ``k`` items per user that the user has not used, by implicit ALS.

    ``usage`` has user, item and n (a count). Each user is first asked for ``2k``
    items; users left with fewer than ``k`` unused ones (they used many of their
    best items) are asked again for four times as many, until every user has
    ``k`` unused items or has been scored against every item. Users and items are numbered in their
    order by distributed sorts. The result is exact,
    and no user is scored against all items unless their usage requires it.
    """
    user_names = global_position(usage.select("user").distinct(), [F.col("user")], "u").withColumn("u", F.col("u").cast("int"))
    item_names = global_position(usage.select("item").distinct(), [F.col("item")], "i").withColumn("i", F.col("i").cast("int"))
    data = usage.join(user_names, "user").join(item_names, "item").select("u", "i", F.col("n").cast("float").alias("n")).checkpoint()
    als = ALS(userCol="u", itemCol="i", ratingCol="n", implicitPrefs=True, rank=rank, maxIter=max_iter,
              regParam=reg, alpha=alpha, seed=seed, coldStartStrategy="drop", nonnegative=True)
    model = als.fit(data)
    n_items = item_names.count()
    used = data.select("u", "i")
    pending = data.select("u").distinct()
    n = min(2 * k, n_items)
    found = None
    while True:
        recs = model.recommendForUserSubset(pending, n).select("u", F.explode("recommendations").alias("r"))
        unused = recs.select("u", F.col("r.i").alias("i"), F.col("r.rating").alias("score")).join(
            used, ["u", "i"], "left_anti"
        )
        w = Window.partitionBy("u").orderBy(F.col("score").desc(), F.col("i"))
        top = unused.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).checkpoint()
        counts = top.groupBy("u").agg(F.count(F.lit(1)).alias("c"))
        done = counts.where(F.col("c") >= k).select("u") if n < n_items else pending
        kept = top.join(done, "u", "left_semi")
        found = kept if found is None else found.unionByName(kept)
        pending = pending.join(done, "u", "left_anti").checkpoint()
        if n >= n_items or pending.isEmpty():
            break
        n = min(4 * n, n_items)
    return found.join(user_names, "u").join(item_names, "i").select(
        "user", "item", F.col("score").cast("double"), F.col("rank").cast("int")
    )
