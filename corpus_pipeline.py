"""Turn a table of raw documents into a training corpus, one written stage at a time.

Every stage keeps rows without a ``doc_id`` or without a text, and passes on further columns of any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import decontaminate, mixing, near_duplicates, queries, resample, secret_scan
from keyflow.session import run_dir


def _columns(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in docs.columns]


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id isn't listed; those without an id stay."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(_columns(docs))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that importance resampling rejects."""
    return _without(docs, resample.resample(docs, queries.good_examples(spark, sf_dir)).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree in four fifths."""
    return _without(docs, near_duplicates.near_duplicates(docs).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return _without(docs, decontaminate.find_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark; the documents stay."""
    found = secret_scan.scan_secrets(docs, "_secrets")
    spans = F.concat(*[f"_secrets.{kind}" for kind in ("assign", "access", "hex", "random")])
    text = F.when(F.size(spans) > 0, secret_scan.remove_secrets(F.col("text"), spans)).otherwise(F.col("text"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(_columns(docs))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's ``rate``, the number of times to use it for the target mix of languages.

    A column ``rate`` that the documents already have is replaced.
    """
    rates = mixing.mix(docs, docs.select("text", F.col("lang").alias("domain")))
    rates = rates.groupBy("doc_id").agg(F.first("rate").alias("rate")).alias("r")
    own = [F.col(f"d.`{c}`") for c in docs.columns if c != "rate"]
    return docs.alias("d").join(rates, F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")), "left").select(*own, "r.rate")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", remove_secrets),
    ("domain mixing", mix_domains),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each is written to the shared folder and read again."""
    out = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{n}")
        docs = spark.read.parquet(f"{out}/{n}")
    return docs
