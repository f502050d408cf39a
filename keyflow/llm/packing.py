"""Pack the tokens of all documents into sequences of one length, with hardly any padding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm import tokens
from keyflow.llm.text import pieces, utf8
from keyflow.session import run_dir


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """32-bit ids, cut at ``ends``, as binary values."""
    return pa.Array.from_buffers(
        pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends * 4), pa.py_buffer(data)]).cast(pa.binary())


def _joined(ids: pa.Array) -> np.ndarray:
    """The 32-bit ids of all binary values, without a copy."""
    ids = ids.cast(pa.large_binary())
    _, offsets, data = ids.buffers()
    ends = np.frombuffer(offsets, np.int64, len(ids) + 1, ids.offset * 8)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]]


def pack(docs: DataFrame, tokenizer: bytes, end: int, id_col: str = "doc_id", length: int = 2048) -> DataFrame:
    """Put the documents' tokens in one row and cut it every ``length`` tokens.

    ``tokenizer`` is the JSON file of a tokenizer that lowers case and drops white space; each document ends with
    the id ``end``. A first pass writes the tokens with their place in their partition, the partitions' totals add up to
    every token's place in the whole corpus, and a second pass cuts the documents at the borders of sequences.

    Returns a row for each piece of a document in a sequence: the id column, ``start`` (tokens of the document
    before it), ``length``, ``ids`` (binary, 32-bit little-endian), ``doc_tokens``, ``sequence_id`` and ``offset`` (place in
    the sequence). All sequences but the last are full. A null or empty text has only the id ``end``. Every row is a
    document of its own, whatever its id.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known, before = tokens.lower_case_words(tokenizer), {}, 0
        for piece in pieces(batches):
            ids, offsets = tokens.encode(*utf8(piece.column("text")), encoder, known)
            ids = np.insert(ids, offsets[1:], end).astype("<u4")
            offsets = offsets + np.arange(len(offsets))
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), piece.column("part"), pa.array(offsets[:-1] + before), pa.array(np.diff(offsets)),
                 _binary(ids, offsets)], ["id", "part", "before", "n", "ids"])
            before += int(offsets[-1])

    kind = docs.schema[id_col].dataType.simpleString()
    out = run_dir(docs.sparkSession, "packing")
    docs.select(F.col(id_col).alias("id"), F.spark_partition_id().alias("part"), "text").mapInArrow(
        encode, f"id {kind}, part int, before long, n long, ids binary").write.parquet(out)
    encoded = docs.sparkSession.read.parquet(out)
    totals = encoded.groupBy("part").agg(F.max(F.col("before") + F.col("n")).alias("n")).toArrow().sort_by("part")
    parts, sums = totals["part"].to_numpy(), np.cumsum(totals["n"].to_numpy())  # a number for each partition

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column("n").to_numpy()
            at = np.searchsorted(parts, batch.column("part").to_numpy())
            first = np.where(at > 0, sums[at - 1], 0) + batch.column("before").to_numpy()
            times = (first + n - 1) // length - first // length + 1
            doc = np.repeat(np.arange(len(n)), times)
            sequence = np.arange(len(doc)) + np.repeat(first // length - np.cumsum(times) + times, times)
            begin, stop = np.maximum(first[doc], sequence * length), np.minimum((first + n)[doc], (sequence + 1) * length)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(doc)), pa.array(begin - first[doc]), pa.array(stop - begin),
                 _binary(_joined(batch.column("ids")), np.concatenate([[0], np.cumsum(stop - begin)])), pa.array(n[doc]),
                 pa.array(sequence), pa.array(begin - sequence * length)],
                ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return encoded.mapInArrow(
        cut, f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    ).withColumnRenamed("id", id_col)


def sequences(packed: DataFrame, pad: int, length: int = 2048) -> DataFrame:
    """Each sequence's ids as an array, padded to ``length`` with the id ``pad``.

    A sequence whose number of tokens is a power of two stays as it is, as such lengths suit
    accelerators. Returns ``sequence_id``, ``n_tokens`` and ``ids``.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(b"".join(p["ids"] for p in row), np.uint32) for row in batch.column("pieces").to_pylist()]
            full = [x if len(x).bit_count() == 1 else np.pad(x, (0, length - len(x)), constant_values=pad) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("sequence_id"), pa.array([len(x) for x in ids], pa.int64()), pa.array(full, pa.list_(pa.int64()))],
                ["sequence_id", "n_tokens", "ids"])

    return packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")).mapInArrow(
        join, "sequence_id long, n_tokens long, ids array<long>")
