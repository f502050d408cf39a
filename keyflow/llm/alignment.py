"""Align the tokens that two tokenizers cut the same texts into."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm import tokens
from keyflow.llm.text import pieces, utf8
from keyflow.session import run_dir


def inner_tokens(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """The tokens of each side that end where no token of the other side ends.

    ``a`` and ``b`` are the ends of two rows of tokens over the same bytes, in order. While both rows run
    one to one, their ends are equal at the present shift of one row against the other: stretches
    of doubling length are compared at once, then of halving length to find the stretch's end.
    There, single steps on the row that lags lead to the next common end and the new shift.
    """
    alone_a, alone_b = [], []
    i = j = 0
    width = 4
    while i < len(a):
        while a[i:i + width] == b[j:j + width] and i < len(a):
            i, j, width = i + width, j + width, width * 2
        while width > 1:
            width //= 2
            if a[i:i + width] == b[j:j + width]:
                i, j = i + width, j + width
        if i >= len(a):
            break
        while a[i] != b[j]:
            if a[i] < b[j]:
                alone_a.append(i)
                i += 1
            else:
                alone_b.append(j)
                j += 1
        i, j, width = i + 1, j + 1, 4
    return alone_a, alone_b


@functools.lru_cache(maxsize=1)
def _numbers(count: int) -> pa.Array:
    """The decimal ids below ``count``, each followed by a comma, a bar, a semicolon and nothing."""
    return pa.array([f"{i}{sign}" for i in range(count) for sign in (",", "|", ";", "")], pa.large_string())


def _listing(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray, texts: np.ndarray, count: int) -> pa.Array:
    """The groups of each text as decimal ids. ``a_ends`` and ``b_ends`` mark the last tokens of groups; ``texts`` counts groups."""
    a_stops, b_stops = np.flatnonzero(a_ends) + 1, np.flatnonzero(b_ends) + 1
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.append(0, b_stops)[np.cumsum(a_ends) - a_ends]] = a * np.int64(4) + a_ends
    order[np.arange(len(b)) + np.append(a_stops, 0)[np.cumsum(b_ends) - b_ends]] = b * np.int64(4) + 2 * b_ends
    stops = np.append(0, a_stops + b_stops)[texts]
    order[stops[1:][np.diff(stops) > 0] - 1] += 1  # nothing follows a text's last group
    _, offsets, data = _numbers(count).take(pa.array(order)).buffers()
    at = np.frombuffer(offsets, np.int64, len(order) + 1)[stops]
    return pa.Array.from_buffers(pa.large_string(), len(texts) - 1, [None, pa.py_buffer(at), data]).cast(pa.string())


def align(docs: DataFrame, byte_level: bytes, sentence_pieces: bytes, id_col: str = "doc_id") -> DataFrame:
    """Group each text's tokens of a byte-level tokenizer (A) and a sentence-piece tokenizer (B) at their common ends.

    Both are given as file contents and see the text with a space before it. Returns a row for each row of ``docs``:
    the id column, ``n_a``, ``n_b``, ``n_groups``, ``groups`` (``a1,a2|b1;a3|b2,b3``: ids of A and B, group by group), ``links``
    (``a * 2**32 + b`` for the last ids of groups, each pair once), ``times`` (how often each stands in the text) and ``block``
    (neighbouring rows of about two megabytes of text). A text that is null or empty, or that one of the tokenizers
    can't spell exactly, has no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_values, b_values = tokens.byte_values(tokens.load(byte_level, True)), tokens.piece_values(tokens.load_pieces(sentence_pieces))
        a_sizes, b_sizes = np.array([len(v) for v in a_values]), np.array([len(v) for v in b_values])
        a_words, b_words = tokens.byte_words(byte_level), tokens.piece_words(sentence_pieces)
        a_known, b_known = {}, {}
        for piece in pieces(batches):
            data, offsets = utf8(pc.binary_join_element_wise(" ", piece.column("text").fill_null(""), ""))
            a, a_at = tokens.encode(data, offsets, a_words, a_known)
            b, b_at = tokens.encode(data, offsets, b_words, b_known, marks=False)
            a_bytes, b_bytes = np.append(0, np.cumsum(a_sizes[a])), np.append(0, np.cumsum(b_sizes[b]))
            size = np.diff(offsets)
            spelt = (size > 1) & (np.diff(a_bytes[a_at]) == size) & (np.diff(b_bytes[b_at]) == size)
            (a, a_at), (b, b_at) = ((ids[np.repeat(spelt, np.diff(at))], np.append(0, np.cumsum(np.diff(at) * spelt))) for ids, at in ((a, a_at), (b, b_at)))
            a_alone, b_alone = inner_tokens(np.cumsum(a_sizes[a]).tolist(), np.cumsum(b_sizes[b]).tolist())
            a_ends, b_ends = np.ones(len(a), bool), np.ones(len(b), bool)
            a_ends[a_alone] = b_ends[b_alone] = False
            texts = np.append(0, np.cumsum(a_ends))[a_at]
            text = np.repeat(np.arange(len(size)), np.diff(texts))
            pair = a[a_ends].astype(np.int64) * len(b_values) + b[b_ends]
            pair, times = np.unique(text * (len(a_values) * len(b_values)) + pair, return_counts=True)
            text, pair = np.divmod(pair, len(a_values) * len(b_values))
            lists = pa.array(np.searchsorted(text, np.arange(len(size) + 1)), pa.int32())
            links = pair // len(b_values) * (1 << 32) + pair % len(b_values)
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(np.diff(a_at)), pa.array(np.diff(b_at)), pa.array(np.diff(texts)),
                 _listing(a, b, a_ends, b_ends, texts, max(len(a_values), len(b_values))), pa.ListArray.from_arrays(lists, pa.array(links)),
                 pa.ListArray.from_arrays(lists, pa.array(times.astype(np.int32))), pa.array([piece.column("row")[0].as_py()] * len(size))],
                ["id", "n_a", "n_b", "n_groups", "groups", "links", "times", "block"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), "text", F.monotonically_increasing_id().alias("row")).mapInArrow(
        run, f"id {kind}, n_a long, n_b long, n_groups long, groups string, links array<long>, times array<int>, block long"
    ).withColumnRenamed("id", id_col)


def _block_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct links of each block in a batch."""
    for batch in batches:
        links = batch.column("links")
        block = np.repeat(batch.column("block").to_numpy(), np.diff(links.offsets.to_numpy()))
        found = pa.table({"block": block, "link": links.flatten(), "n": batch.column("times").flatten()})
        yield from found.group_by(["block", "link"]).aggregate([("n", "sum")]).rename_columns(["block", "link", "n"]).to_batches()


def _weigh(names: list[str], texts: pa.Table, known: pa.Table) -> pa.Table:
    known = known.sort_by("link")
    links = texts["links"].combine_chunks()
    lists = links.offsets.to_numpy() - links.offsets[0].as_py()
    at = np.searchsorted(known["link"].to_numpy(), links.flatten().to_numpy())
    times = texts["times"].combine_chunks().flatten().to_numpy().astype(np.int64)

    def total(values: np.ndarray) -> pa.Array:
        return pa.array(np.diff(np.append(0, np.cumsum(values))[lists]))

    best, n = (known[c].to_numpy()[at] if len(at) else times for c in ("best", "n"))
    return pa.table([*(texts[c] for c in names), total(times * best), total(times * n)], [*names, "n_best", "count_sum"])


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Judge each text's links by how often the whole corpus links the same two ids.

    ``aligned`` comes from ``align``; other columns are kept. Adds ``n_best``, the text's links whose pair is, for its id of B, the
    commonest or as common as it, and ``count_sum``, the pairs' counts added over the text's links. Counts
    are joined to each block's distinct links, of which there are far fewer than links in its texts.
    """
    spark, out = aligned.sparkSession, run_dir(aligned.sparkSession, "alignment")
    aligned.write.parquet(f"{out}/texts")
    texts = spark.read.parquet(f"{out}/texts")
    texts.select("block", "links", "times").mapInArrow(_block_links, "block long, link long, n long").write.parquet(f"{out}/links")
    links = spark.read.parquet(f"{out}/links")
    counts = links.groupBy("link").agg(F.sum("n").alias("n")).withColumn("b", F.col("link") % (1 << 32))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    counts = counts.join(most, "b").select("link", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    known = links.select("block", "link").distinct().join(counts, "link")
    names = [c for c in aligned.columns if c not in ("block", "links", "times")]
    schema = ", ".join([*(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in names), "n_best long, count_sum long"])

    return texts.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(functools.partial(_weigh, names), schema)
