"""Find benchmark items that stand inside documents of any length."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.text import pieces, shingles, utf8, words

HASHES = 64
_FACTORS = np.random.default_rng(64).integers(1, 2**62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class ItemIndex:
    """Benchmark items by shingle length and size class, each with its MinHash values.

    A class holds items of 2^j up to 2^(j+1) distinct shingles. Documents are searched in blocks of
    2^(j+1) shingles. At least half of an item that stands in a document lies in one block, which
    is of similar size, so the two share any MinHash value with a chance of one in six or
    more, and one of 64 values with near certainty.
    """

    def __init__(self, items: list[tuple[object, str]], size: int):
        hashes, offsets = words(*utf8(pa.array([text for _, text in items], pa.string())))
        self.ids = [item for item, _ in items]
        self.sets: list[np.ndarray] = []
        self.searches: dict[int, dict[int, list[int]]] = {}
        for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
            length = min(size, int(end - start))
            own = np.unique(shingles(hashes[start:end], np.array([0, end - start]), size)[0])
            self.sets.append(own)
            if len(own):
                classes = self.searches.setdefault(length, {})
                classes.setdefault(int(np.log2(len(own))), []).append(i)
        self.tables = {
            length: {j: [self._table(members, factor) for factor in _FACTORS] for j, members in sorted(classes.items())}
            for length, classes in self.searches.items()
        }

    def _table(self, members: list[int], factor: np.uint64) -> tuple[np.ndarray, np.ndarray]:
        values = np.array([(self.sets[i] * factor).min() for i in members], np.uint64)
        order = np.argsort(values, kind="stable")
        return values[order], np.array(members)[order]

    def candidates(self, found: np.ndarray, offsets: np.ndarray, length: int) -> set[tuple[int, int]]:
        """(text, item) pairs that share a MinHash value in some block of the text."""
        pairs: set[tuple[int, int]] = set()
        blocks = {}
        for j in self.tables[length]:
            step = 2 << j
            counts = -(-np.diff(offsets) // step)
            text = np.repeat(np.arange(len(counts)), counts)
            nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
            blocks[j] = offsets[text] + nth * step, text
        for k, factor in enumerate(_FACTORS):
            hashed = found * factor
            for j, tables in self.tables[length].items():
                starts, text = blocks[j]
                least = np.minimum.reduceat(hashed, starts)
                values, members = tables[k]
                low, high = np.searchsorted(values, least), np.searchsorted(values, least, side="right")
                for b in np.flatnonzero(high > low):
                    pairs.update((int(text[b]), int(i)) for i in members[low[b]:high[b]])
        return pairs


def find_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id",
               containment: float = 0.8, size: int = 5, block_chars: int = 8_000_000) -> DataFrame:
    """(document, item, share) wherever a document holds ``containment`` of an item's word shingles.

    Candidates come from MinHash values and are confirmed on the full sets of ``size``-word shingles
    of the whole document; an item with fewer words must stand there whole. The benchmark is
    taken in blocks of about ``block_chars`` characters, each sent to all tasks, and the
    documents are read once for each block and never shuffled. Case is ignored. Items and documents that are null or
    have no words match nothing. Ids may be of any type and null. Repeated rows are found as often as they occur.
    """
    spark = docs.sparkSession
    schema = f"{id_col} {docs.schema[id_col].dataType.simpleString()}, " \
             f"{item_col} {benchmark.schema[item_col].dataType.simpleString()}, share double"
    texts = docs.select(F.col(id_col).alias("id"), F.lower("text").alias("text"))
    item_type = benchmark.select(item_col).limit(0).toArrow().schema.field(0).type
    found = []
    for block in _blocks(benchmark.select(item_col, F.lower("text").alias("text")).where(F.col("text").isNotNull()), block_chars):
        search = functools.partial(_search, ItemIndex(block, size), containment, [id_col, item_col, "share"], item_type)
        found.append(texts.mapInArrow(search, schema))
    return functools.reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], schema)


def _blocks(items: DataFrame, most: int) -> Iterator[list[tuple[object, str]]]:
    block, held = [], 0
    for item, text in items.toLocalIterator():
        block.append((item, text))
        held += len(text)
        if held >= most:
            yield block
            block, held = [], 0
    if block:
        yield block


def _search(index: ItemIndex, containment: float, names: list[str], item_type: pa.DataType,
            batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        hashes, offsets = words(*utf8(piece.column("text")))
        rows, items, shares = [], [], []
        for length in index.tables:
            found, at = shingles(hashes, offsets, length)
            if not len(found):
                continue
            for row, item in sorted(index.candidates(found, at, length)):
                share = np.isin(index.sets[item], found[at[row]:at[row + 1]]).mean()
                if share >= containment - 1e-9:
                    rows.append(row), items.append(index.ids[item]), shares.append(share)
        yield pa.RecordBatch.from_arrays(
            [piece.column("id").take(pa.array(rows, pa.int64())), pa.array(items, item_type), pa.array(shares, pa.float64())], names)
