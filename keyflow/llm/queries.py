"""The corpus operators applied to the tables of one folder, with production parameters."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import (
    alignment, clustering, decontaminate, language_id, license_scan, mixing, near_duplicates, packing, quality_rules,
    repeats, resample, secret_scan, url_filter,
)

URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(spark.read.parquet(f"{root}/pages.parquet"), rules)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every document's license names: where they stand, and the labels they give."""
    found = license_scan.scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
    at = F.transform("places", lambda p: p["at"].cast("long"))
    names = F.array_sort(F.array_distinct(F.transform("places", lambda p: p["label"])))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(at).alias("first_word"), F.array_max(at).alias("last_word"),
        F.array_join(names, ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every document's secrets: how many of each fixed kind, a digest of their places, and all places."""
    found = secret_scan.scan_secrets(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))

    def listed(*kinds: str) -> Column:
        spans = F.flatten(F.array(*[
            F.transform(f"secrets.{kind}", _place(order, kind)) for order, kind in enumerate(kinds)
        ]))
        return F.array_join(F.transform(F.sort_array(spans), lambda s: s["said"]), ",")

    kinds = ["assign", "access", "hex"]
    return found.select(
        "doc_id", *[F.size(f"secrets.{kind}").cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(listed(*kinds), 256).alias("base_sha256"), listed(*kinds, "random").alias("spans"),
    )


def _place(order: int, kind: str) -> Callable[[Column], Column]:
    return lambda span: F.struct(
        span["start"].alias("start"), F.lit(order).alias("order"),
        F.concat_ws(":", F.lit(kind), span["start"], span["end"]).alias("said"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality measures and whether the rules keep it."""
    return quality_rules.judge_quality(spark.read.parquet(f"{root}/documents.parquet"))


def good_examples(spark: SparkSession, root: str) -> DataFrame:
    """Which labelled documents are of good quality and not toxic."""
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    return spark.read.parquet(f"{root}/labels.parquet").select("doc_id", good.alias("good"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's importance weight and whether it is in the sample that resembles good ones."""
    return resample.resample(spark.read.parquet(f"{root}/documents.parquet"), good_examples(spark, root))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that stands in a document, with the share of it found there."""
    return decontaminate.find_items(
        spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's predicted language; a quarter of the documents is held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    trees = language_id.learn(docs.where(~held_out).select("text", F.col("lang").alias("language")))
    return language_id.identify(docs, trees).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands elsewhere too, in passages of 400 bytes or more, and a digest of the rest."""
    found = repeats.remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies, by two-word shingles."""
    return near_duplicates.near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), size=2)


def document_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often to use every document so that small languages get a larger share of all words."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return mixing.mix(docs, docs.select("text", F.col("lang").alias("domain")))


def _tokenizer(name: str, folder: str | None) -> bytes:
    """A tokenizer's file from ``folder``, or from the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How two tokenizers' tokens of every document line up, and how usual its pairs of tokens are."""
    aligned = alignment.align(
        spark.read.parquet(f"{root}/documents.parquet"), _tokenizer("byte_bpe_50k.json", tokenizers),
        _tokenizer("piece_bpe_32k.model", tokenizers))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    found = alignment.weigh_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    # Tokens have a byte at least, so two end together only as the last ones of a group.
    return found.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 2,048 tokens, with a checksum of its ids."""
    packed = packing.pack(spark.read.parquet(f"{root}/documents.parquet"), _tokenizer("word_bpe_49k.json", tokenizers), end=1)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding, its distance from the centroid, and a digest of that centroid."""
    vectors = clustering.to_grid(spark.read.parquet(f"{root}/embeddings.parquet"), "embedding", size=64, scale=64)
    return clustering.cluster(vectors).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
