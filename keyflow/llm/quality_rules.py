"""Judge texts by repetition, and by how far their letters and common words are from their language's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAP = r"[\x20\x09-\x0D]+"
WINDOW = 8

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once for each row, however often later columns use it."""
    return df.withColumn(name, F.explode(F.array(value)))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def repeated_words(df: DataFrame, hashes: str, name: str) -> DataFrame:
    """Count the words inside runs of eight words that occur more than once in the row.

    Sorting the runs' hashes with their places puts equal runs side by side. The places
    of those, sorted again, cover eight words each, less where the next one starts earlier.
    """
    last = F.size(hashes) - WINDOW
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))
    none = F.array().cast("array<struct<run:long,at:int>>")
    df = once(df, "_runs", F.when(last >= 1, runs).otherwise(F.array().cast("array<long>")))
    placed = F.sort_array(F.transform("_runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    df = once(df, "_placed", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), placed).otherwise(none))
    again = F.filter("_placed", lambda x, i: (
        F.coalesce(x["run"] == F.get("_placed", i + 1)["run"], F.lit(False))
        | F.coalesce(x["run"] == F.get("_placed", i - 1)["run"], F.lit(False))
    ))
    df = once(df, "_again", F.sort_array(F.transform(again, lambda x: x["at"])))
    covered = F.transform("_again", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_again", i + 1) - at, F.lit(WINDOW))))
    return df.withColumn(name, _sum(covered)).drop("_runs", "_placed", "_again")


def divergence(p: Column, q: Column) -> Column:
    """The Jensen-Shannon distance of two histograms that each add up to one, from 0 to 1."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    parts = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda total, x: total + x) / 2, F.lit(0.0)))


def common_words(docs: DataFrame, size: int) -> DataFrame:
    """The ``size`` most frequent words of each language, as hashes, from one pass with small sketches."""
    return (
        docs.select("language", F.explode(F.split("text", GAP)).alias("word")).where(F.col("word") != "")
        .groupBy("language").agg(F.expr(f"approx_top_k(xxhash64(word), {size}, {64 * size})").alias("top"))
        .select(F.col("language").alias("of"), F.transform("top", lambda x: x["item"]).alias("common"))
    )


def measure(docs: DataFrame, common: DataFrame) -> DataFrame:
    """Each document's measures and its two histograms, ``letters`` and ``frequent``.

    ``letters`` has the shares of lower-case letters and what isn't listed next, upper-case
    letters, digits, white space, symbols and punctuation. ``frequent`` has the shares of the
    language's common words, then of all other words.
    """
    size = F.length("text")
    df = docs.join(F.broadcast(common), F.col("language").eqNullSafe(F.col("of")), "left").drop("of")
    df = once(df, "_words", F.array_remove(F.split("text", GAP), ""))
    df = once(df, "_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    df = repeated_words(df, "_hashes", "n_repeat_words")
    df = once(df, "_lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    df = df.select(
        "*", F.size("_words").cast("long").alias("n_words"),
        _sum(F.transform("_words", lambda w: F.length(w))).alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("_upper"),
        F.regexp_count("text", F.lit("[0-9]")).alias("_digits"),
        F.regexp_count("text", F.lit(r"""[.,;:!?'"()\[\]/-]""")).alias("_marks"),
        F.filter("_hashes", lambda w: F.coalesce(F.array_contains("common", w), F.lit(False))).alias("_known"),
    )
    listed = [F.col("_upper"), F.col("_digits"), size - F.col("word_chars"), F.col("n_symbols"), F.col("_marks")]
    rest = size
    for n in listed:
        rest = rest - n
    counts = F.transform(F.coalesce("common", F.array().cast("array<long>")), lambda c: F.size(F.filter("_known", lambda w: w == c)))
    share = lambda total: lambda n: n / F.greatest(total, F.lit(1))
    return df.select(
        *docs.columns, *MEASURES,
        F.transform(F.array(rest, *listed), share(size)).alias("letters"),
        F.transform(F.concat(counts, F.array(F.size("_hashes") - F.size("_known"))), share(F.size("_hashes"))).alias("frequent"),
    )


def judge_quality(docs: DataFrame, id_col: str = "doc_id", language_col: str = "lang", common: int = 16,
                  least_words: int = 50, letters_limit: float = 0.3, words_limit: float = 0.4,
                  absence: float = 0.9) -> DataFrame:
    """Each document's measures, distances and verdict.

    ``base_failed``: fewer than 20 words, or over 30 % of the words in repeated runs of eight.
    The references are the mean histograms of each language's documents that pass
    this and have ``least_words`` words; documents without a language count as one more.
    ``letters_distance`` and ``words_distance`` are Jensen-Shannon distances to them, null for
    shorter texts, whose histograms say little; ``kept`` is false where a distance is over its
    limit. The limit for words is at most ``absence`` of the distance that a text without any of its
    language's common words has, so that texts in another language and bare word lists fail. A null or empty text has no words and fails. Repeated rows are judged alike.
    """
    texts = docs.select(F.col(id_col), F.col(language_col).alias("language"), F.coalesce("text", F.lit("")).alias("text"))
    measured = measure(texts, common_words(texts, common)).drop("text").withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    ).checkpoint()
    judged = ~F.col("base_failed") & (F.col("n_words") >= least_words)
    means = lambda name, size: F.array(*[F.avg(F.get(name, F.lit(i))) for i in range(size)])
    references = measured.where(judged).groupBy(F.col("language").alias("of")).agg(
        means("letters", 6).alias("usual_letters"), means("frequent", common + 1).alias("usual_words")
    )
    last = F.size("usual_words") - 1
    without = F.transform("usual_words", lambda _, i: F.when(i == last, 1.0).otherwise(0.0))
    references = references.withColumn("most", F.least(F.lit(words_limit), absence * divergence(without, F.col("usual_words"))))
    distance = lambda own, usual: F.when(F.col("n_words") >= least_words, divergence(F.col(own), F.col(usual)))
    return (
        measured.join(F.broadcast(references), F.col("language").eqNullSafe(F.col("of")), "left")
        .withColumn("letters_distance", distance("letters", "usual_letters"))
        .withColumn("words_distance", distance("frequent", "usual_words"))
        .withColumn("kept", ~F.col("base_failed")
                    & (F.coalesce("letters_distance", F.lit(0.0)) <= letters_limit)
                    & (F.coalesce("words_distance", F.lit(0.0)) <= F.coalesce("most", F.lit(words_limit))))
        .select(id_col, *MEASURES, "base_failed", "kept", "letters_distance", "words_distance")
    )
