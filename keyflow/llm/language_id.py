"""Tell the language of whole texts by how well each language's byte contexts compress them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.text import pieces, utf8

ORDER = 3
UNDETERMINED = "und"


@dataclass
class ContextTrees:
    """Frozen code lengths, in bits, of every byte after every context, one column for each language.

    Contexts are the 1 to 3 bytes before a byte. ``second`` and ``third`` lead from a context
    to the longer one, where the tree has it; ``bits[context * 256 + byte]`` has the lengths.
    """

    languages: list[str]
    second: np.ndarray
    third: np.ndarray
    bits: np.ndarray

    def lengths(self, padded: np.ndarray, at: np.ndarray) -> np.ndarray:
        one = padded[at - 1].astype(np.int64)
        node = self.second[one * 256 + padded[at - 2]]
        deeper = self.third[node * 256 + padded[at - 3]]
        return self.bits[np.where(deeper > 0, deeper, node) * 256 + padded[at]]


def _padded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes with three line feeds before each text, every byte's place, and the texts' offsets."""
    data, offsets = utf8(texts)
    at = np.arange(len(data)) + ORDER * (1 + np.repeat(np.arange(len(texts)), np.diff(offsets)))
    out = np.full(len(data) + ORDER * len(texts), 10, np.uint8)
    out[at] = data
    return out, at, offsets


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte follows each three bytes, for each language in a piece."""
    for piece in pieces(batches):
        padded, at, offsets = _padded(piece.column("text"))
        grams = np.zeros(len(at), np.int64)
        for back in range(ORDER, -1, -1):
            grams = grams * 256 + padded[at - back]
        codes = piece.column("language").dictionary_encode()
        which = np.repeat(codes.indices.to_numpy(zero_copy_only=False), np.diff(offsets))
        for i, language in enumerate(codes.dictionary.to_pylist()):
            found, n = np.unique(grams[which == i], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(found), pa.string()), pa.array(found), pa.array(n)], ["language", "gram", "n"])


def learn(labelled: DataFrame, sample: int = 4000, contexts: int = 16_384) -> ContextTrees:
    """Count byte contexts in about ``sample`` texts of each language, each row with the same chance.

    ``labelled`` has ``text`` and ``language``. The trees of all languages together keep the most
    frequent contexts, ``contexts`` divided by the number of languages, so the model's size is
    bounded. A byte not seen after a context costs an escape, then its length after the shorter
    context (escape method C, without exclusions); at the root every byte is equally likely.
    """
    labelled = labelled.where(F.col("text").isNotNull() & F.col("language").isNotNull())
    share = labelled.groupBy("language").agg((F.lit(float(sample)) / F.count(F.lit(1))).alias("share"))
    chosen = labelled.join(F.broadcast(share), "language").where(
        F.rand(7) < F.col("share"))
    counts = (
        chosen.select("language", "text").mapInArrow(_count, "language string, gram long, n long")
        .groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow()  # bounded by the sample
    )
    languages, own = np.unique(counts["language"].to_numpy().astype(str), return_inverse=True)
    languages = languages.tolist()
    grams, n = counts["gram"].to_numpy(), counts["n"].to_numpy().astype(np.float64)
    byte = grams & 255
    one, two, three = (grams >> 8) & 255, (grams >> 8) & 0xFFFF, grams >> 8

    def frequent(values: np.ndarray, weights: np.ndarray, keep: int) -> np.ndarray:
        found, inverse = np.unique(values, return_inverse=True)
        total = np.bincount(inverse, weights, len(found))
        return np.sort(found[np.argsort(-total, kind="stable")[:keep]])

    size = max(contexts // max(len(languages), 1), 64)
    pairs = frequent(two, n, size // 3)
    longer = np.isin(two, pairs)
    triples = frequent(three[longer], n[longer], size - len(pairs))
    second = np.repeat(np.arange(256), 256)
    second[(pairs & 255) * 256 + (pairs >> 8)] = 256 + np.arange(len(pairs))
    third = np.zeros((256 + len(pairs)) * 256, np.int64)
    parent = 256 + np.searchsorted(pairs, triples & 0xFFFF)
    third[parent * 256 + (triples >> 16)] = 256 + len(pairs) + np.arange(len(triples))

    bits = np.empty((256 + len(pairs) + len(triples), 256, len(languages)), np.float32)

    def after(context: np.ndarray, known: np.ndarray, shorter: np.ndarray, mine: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(known, context), len(known) - 1)
        mine = mine & (known[place] == context)
        seen = np.bincount(place[mine] * 256 + byte[mine], n[mine], len(known) * 256).reshape(-1, 256)
        total, kinds = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
        whole = np.maximum(total + kinds, 1)
        escape = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / whole), 0)
        return np.where(seen > 0, -np.log2(np.maximum(seen, 1) / whole), escape + shorter)

    for i in range(len(languages)):
        mine = own == i
        root = after(np.zeros_like(one), np.zeros(1, np.int64), np.full((1, 256), 8.0), mine)
        first = after(one, np.arange(256), root, mine)
        bits[:256, :, i] = first
        if len(pairs):
            middle = after(two, pairs, first[pairs & 255], mine)
            bits[256:256 + len(pairs), :, i] = middle
            bits[256 + len(pairs):, :, i] = after(three, triples, middle[np.searchsorted(pairs, triples & 0xFFFF)], mine)
    return ContextTrees(languages, second, third, bits.reshape(len(bits) * 256, len(languages)))


def identify(docs: DataFrame, trees: ContextTrees, id_col: str = "doc_id") -> DataFrame:
    """The language whose tree gives each whole text the shortest code, and its posterior probability.

    Returns the id column, ``lang_pred`` and ``score``, a row for each row of ``docs``. A text that is
    null or has no letter is ``und`` with score 0, as is every text if no language was learned.
    Of equal lengths the first language by name wins.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*trees.languages, UNDETERMINED], object)
        for piece in pieces(batches):
            padded, at, offsets = _padded(piece.column("text"))
            total = np.zeros((piece.num_rows, max(len(trees.languages), 1)))
            full = np.flatnonzero(np.diff(offsets))
            if len(full) and trees.languages:
                total[full] = np.add.reduceat(trees.lengths(padded, at), offsets[full], axis=0, dtype=np.float64)
            known = piece.column("letters").to_numpy(zero_copy_only=False) & bool(trees.languages)
            best = np.where(known, total.argmin(1), len(names) - 1)
            score = np.where(known, 1 / np.exp2(np.maximum(total.min(1, keepdims=True) - total, -1000)).sum(1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(names[best], pa.string()), pa.array(score)], [id_col, "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select(F.col(id_col).alias("id"), "text", letters).mapInArrow(
        predict, f"{id_col} {kind}, lang_pred string, score double")
