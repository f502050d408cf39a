"""Keep the documents that look as if drawn from a set of good examples."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.text import pieces, shingles, utf8, words

BUCKETS = 1 << 20
PASSAGE = 3


def _grams(piece: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the texts' words, then of their word pairs, each with the texts' offsets."""
    hashes, offsets = words(*utf8(piece.column("text")))
    pairs, at = shingles(hashes, offsets, 2)
    return [((h % np.uint64(BUCKETS)).astype(np.int64), o) for h, o in ((hashes, offsets), (pairs, at))]


def log_ratios(docs: DataFrame, ids: np.ndarray, id_col: str) -> np.ndarray:
    """The log ratio of each n-gram bucket's probability among the examples and in the whole corpus.

    Every document counts for the corpus, those whose id has one of the given hashes for the target. Both are counted in
    one pass, which sends a row for each used bucket of a partition. The ratio is drawn towards 1
    where few examples are expected.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for piece in pieces(batches):
            good = np.isin(piece.column("id").to_numpy(), ids)
            for buckets, offsets in _grams(piece):
                raw += np.bincount(buckets, minlength=BUCKETS)
                target += np.bincount(buckets[np.repeat(good, np.diff(offsets))], minlength=BUCKETS)
        used = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array(raw[used]), pa.array(target[used])], ["bucket", "raw", "target"])

    counts = (
        docs.select(F.xxhash64(id_col).alias("id"), "text").mapInArrow(count, "bucket int, raw long, target long")
        .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow()  # a row for each bucket
    )
    out = np.zeros(BUCKETS, np.float32)
    raw, target = counts["raw"].to_numpy().astype(np.float64), counts["target"].to_numpy().astype(np.float64)
    expected = raw * target.sum() / max(raw.sum(), 1)
    out[counts["bucket"].to_numpy()] = np.log((target + 5) / (expected + 5))
    return out


def measure(docs: DataFrame, ratios: np.ndarray, ids: np.ndarray, id_col: str) -> DataFrame:
    """The log ratios of each document's average and least typical passage of three words.

    Adds the number of passages, and whether the document is one of the examples, given by hashes of their ids.
    """

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            (one, offsets), (two, at) = _grams(piece)
            value = ratios[one].astype(np.float64)
            # A text's pairs begin with its words, and its last word begins no pair.
            value[np.arange(len(two)) + np.repeat(offsets[:-1] - at[:-1], np.diff(at))] += ratios[two]
            total = np.concatenate([[0.0], np.cumsum(value)])
            starts = np.arange(len(value))
            ends = np.minimum(starts + PASSAGE, np.repeat(offsets[1:], np.diff(offsets)))
            starts = np.maximum(np.minimum(starts, ends - PASSAGE), np.repeat(offsets[:-1], np.diff(offsets)))
            n = np.diff(offsets)
            average = PASSAGE * (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(n, 1)
            worst = np.zeros(piece.num_rows)
            full = np.flatnonzero(n)
            if len(full):
                worst[full] = np.minimum.reduceat(total[ends] - total[starts], offsets[full])
            passages = np.where(n > 0, np.maximum(n - PASSAGE + 1, 1), 0)
            example = np.isin(piece.column("key").to_numpy(), ids)
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), *map(pa.array, (average, worst, passages, example))],
                [id_col, "average", "worst", "passages", "example"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col).alias("key"), "text").mapInArrow(
        weigh, f"{id_col} {kind}, average double, worst double, passages long, example boolean")


def importance(measured: DataFrame, good: DataFrame, id_col: str) -> DataFrame:
    """Each document's log importance weight: that of its average passage, less what its worst one lacks.

    A few words of abuse in a long text would vanish in its average. But the more passages a text
    has, the odder is the oddest of them: the least of n values falls with log n. So the
    worst passage only counts by how far it is below the line through those of ``good``.
    """
    size = F.log(F.greatest("passages", F.lit(1)))
    line = good.where("passages > 0").agg(F.regr_slope("worst", size), F.avg("worst"), F.avg(size)).first()
    slope, worst, middle = (x or 0.0 for x in line)
    lack = F.least(F.col("worst") - worst - min(slope, 0.0) * (size - middle), F.lit(0.0))
    weight = F.when(F.col("passages") > 0, F.col("average") + lack).otherwise(0.0)
    return measured.select(id_col, weight.alias("weight"), "example")


STEP = 64  # bins to a unit of weight


def _bin(value):
    return F.floor(F.greatest(F.least(value, F.lit(1000.0)), F.lit(-1000.0)) * STEP).cast("int")


def resample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", examples: int = 50_000,
             temperature: float = 0.1, seed: int = 7) -> DataFrame:
    """Importance resampling towards the good labelled documents, without replacement.

    ``labels`` has the id column and a boolean ``good``. Each document's weight compares hashed n-gram
    models of the good examples, ``examples`` at most, and of the whole corpus. A fifth of the
    examples is kept out of the model, as a text weighs more in a model that has learned it. The
    sample's size k is the number of documents whose weight is above the cut that best parts
    these and other good documents outside the model from those labelled otherwise; the k documents with the largest weight plus Gumbel noise, scaled by
    ``temperature``, stay, with ties in a 64th of a unit kept. Returns the id column, ``weight`` and
    ``kept``. Without two good labels and another one all stay. Null and empty texts weigh 0. Rows that
    share an id and text are judged alike.
    """
    labels = labels.where(F.col("good").isNotNull()).groupBy(id_col).agg(F.min("good").alias("good"))
    own_id = F.xxhash64(F.col(id_col).cast(docs.schema[id_col].dataType)).alias("id")
    ids = labels.where("good").dropna().select(own_id).orderBy("id").limit(examples).toArrow()["id"].to_numpy()
    ids = np.delete(ids, np.s_[1::5])
    measured = measure(docs, log_ratios(docs, ids, id_col), ids, id_col).checkpoint()
    held_out = measured.where("not example").join(labels.where("good"), id_col)
    weighed = importance(measured, held_out, id_col)
    judged = weighed.join(labels, id_col).where("not good or not example")
    weighed = weighed.drop("example")
    bins = judged.groupBy(_bin(F.col("weight")).alias("bin"), "good").count().toPandas()
    good, bad = bins[bins["good"]], bins[~bins["good"].astype(bool)]
    if good.empty or bad.empty:
        return weighed.withColumn("kept", F.lit(True))
    cuts = np.arange(bins["bin"].min(), bins["bin"].max() + 2)
    lost = np.array([good.loc[good["bin"] < c, "count"].sum() for c in cuts]) / good["count"].sum()
    passed = np.array([bad.loc[bad["bin"] >= c, "count"].sum() for c in cuts]) / bad["count"].sum()
    cost = 4 * lost + passed  # to lose a good document is worse
    best = cuts[cost == cost.min()]
    cut = int(best[len(best) // 2])
    uniform = (F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    keyed = weighed.withColumn("key", _bin(F.col("weight") - temperature * F.log(-F.log(uniform))))
    size = weighed.where(_bin(F.col("weight")) >= cut).count()
    above, limit = 0, -1000 * STEP
    for key, n in sorted(keyed.groupBy("key").count().collect(), reverse=True):  # at most 128,001 bins
        above, limit = above + n, key
        if above >= size:
            break
    return keyed.withColumn("kept", F.col("key") >= limit).drop("key")
