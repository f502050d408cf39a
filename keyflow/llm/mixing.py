"""Sampling rates that bring a corpus to target shares of its domains."""

from __future__ import annotations

import logging

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.quality_rules import GAP

log = logging.getLogger(__name__)


def domain_posteriors(docs: DataFrame, labelled: DataFrame, id_col: str, sample: int, features: int) -> tuple[DataFrame, list[str]]:
    """Each document's word count and its probability of belonging to each domain, and the domains' names.

    A naive Bayes model over hashed words learns from about ``sample`` texts of each domain in
    ``labelled`` (``text`` and ``domain``), each row with the same chance.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), GAP), "").alias("words")
    labelled = labelled.where(F.col("text").isNotNull() & F.col("domain").isNotNull())
    share = labelled.groupBy("domain").agg((F.lit(float(sample)) / F.count(F.lit(1))).alias("share"))
    chosen = labelled.join(F.broadcast(share), "domain").where(
        F.rand(7) < F.col("share")).select("domain", words).checkpoint()
    indexer = StringIndexer(inputCol="domain", outputCol="label", stringOrderType="alphabetAsc").fit(chosen)
    hashing = HashingTF(numFeatures=features, inputCol="words", outputCol="features")
    model = NaiveBayes(smoothing=0.1).fit(hashing.transform(indexer.transform(chosen)))
    scored = model.transform(hashing.transform(docs.select(id_col, words)))
    return scored.select(
        id_col, F.size("words").cast("long").alias("n_words"), vector_to_array("probability").alias("posterior")
    ), list(indexer.labels)


def _rate(weights: list[float]) -> Column:
    rate = F.lit(1.0)
    for i, weight in enumerate(weights):
        rate = rate + F.get("posterior", F.lit(i)) * weight
    return F.greatest(rate, F.lit(0.0))


def mix(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", targets: dict[str, float] | None = None,
        flatten: float = 0.5, sample: int = 2000, features: int = 4096, tolerance: float = 1e-4,
        rounds: int = 200) -> DataFrame:
    """Give each document a rate, the number of times to use it, so that domains meet their targets.

    Documents belong to domains by probability. The rates are at least 0 and solve the least-squares
    problem that expected words of each domain, added over all documents, equal the
    domain's target share of all words. They start at 1 and move by projected gradient steps;
    as a document's gradient depends only on its posterior, the steps add up to one weight
    for each domain, and a round is one sum over the narrow table of posteriors.
    ``targets`` maps domains to weights, 0 if missing; without it a domain's target is its present
    share to the power ``flatten``, which lifts small domains. Returns the id column, ``n_words``,
    ``domain`` (the likeliest), ``posterior`` and ``rate``. Null and empty texts have no words and
    no influence. Without labelled texts every rate is 1. A target for a domain that no labelled text has is an
    error; targets still missed after ``rounds`` are logged.
    """
    if labelled.where(F.col("text").isNotNull() & F.col("domain").isNotNull()).isEmpty():
        return docs.select(id_col, F.lit(0).cast("long").alias("n_words"), F.lit(None).cast("string").alias("domain"),
                           F.lit(None).cast("double").alias("posterior"), F.lit(1.0).alias("rate"))
    scored, domains = domain_posteriors(docs, labelled, id_col, sample, features)
    unknown = sorted(d for d, weight in (targets or {}).items() if weight > 0 and d not in domains)
    if unknown:
        raise ValueError(f"no labelled text belongs to the target domains {unknown}")
    scored = scored.checkpoint()

    def totals(weights: list[float]) -> list[float]:
        words = F.col("n_words") * _rate(weights)
        return [x or 0.0 for x in scored.agg(*[F.sum(words * F.get("posterior", F.lit(i))) for i in range(len(domains))]).first()]

    weights = [0.0] * len(domains)
    present = totals(weights)
    whole = max(sum(present), 1.0)
    wanted = [targets.get(d, 0.0) if targets else (n / whole) ** flatten for d, n in zip(domains, present)]
    wanted = [w / (sum(wanted) or 1.0) * whole for w in wanted]
    reached = present
    for _ in range(rounds):
        if max(abs(w - n) for w, n in zip(wanted, reached)) <= tolerance * whole:
            break
        weights = [x + (w - n) / max(p, 1.0) for x, w, n, p in zip(weights, wanted, reached, present)]
        reached = totals(weights)
    else:
        log.warning("targets missed after %d rounds: %s", rounds, {d: (w, n) for d, w, n in zip(domains, wanted, reached)})
    best = F.array_max("posterior")
    return scored.select(
        id_col, "n_words", F.get(F.lit(domains), (F.array_position("posterior", best) - 1).cast("int")).alias("domain"),
        best.alias("posterior"), _rate(weights).alias("rate"),
    )
