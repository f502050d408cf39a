"""Remove long passages that stand anywhere else in the corpus, to the byte."""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.suffix_array import permuted_common_prefixes, suffix_array
from keyflow.llm.text import PIECE_BYTES, mix, utf8
from keyflow.session import run_dir

LONGEST = 1024  # starts in a stretch
SHARD_BYTES = 1 << 19
WIDTHS = 64, 8, 1  # starts in a part of a stretch whose anchor is crowded, and in parts of parts still crowded
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _FACTOR)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress every text by itself, as whole texts are shuffled twice."""
    codec = pa.Codec("zstd")
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        packed = [codec.compress(data[a:b], asbytes=True) for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("row"), pa.array(np.diff(offsets)), pa.array(packed, pa.binary())],
            ["id", "row", "n_bytes", "packed"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with about two megabytes of text, or one row; their texts' bytes, joined, and the offsets between them."""
    codec = pa.Codec("zstd")
    for batch in batches:
        sizes = batch.column("n_bytes").to_numpy()
        offsets, start = np.append(0, np.cumsum(sizes)), 0
        while start < batch.num_rows:
            end = max(int(np.searchsorted(offsets, offsets[start] + PIECE_BYTES, side="right")) - 1, start + 1)
            piece = batch.slice(start, end - start)
            texts = [codec.decompress(p.as_buffer(), int(n)) for p, n in zip(piece.column("packed"), sizes[start:end]) if n]
            yield piece, np.frombuffer(b"".join(texts), np.uint8), offsets[start:end + 1] - offsets[start]
            start = end


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` bytes, put together from runs of powers of two."""
    part, width, power, out, done = _CODES[data], 1, _FACTOR, None, 0
    while True:
        if size & width:
            out = part if out is None else out[:len(part) - done] * power + part[done:]
            done += width
            out = out[:len(data) - done + 1]
        if done == size:
            return mix(out)
        part = part[:-width] * power + part[width:]
        width *= 2
        power = np.uint64(int(power) ** 2 % 2**64)


def _least(values: np.ndarray, count: int) -> np.ndarray:
    """The least of every ``count`` neighbouring values."""
    width = 1
    while width * 2 <= count:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:len(values) - (count - width)], values[count - width:])


def _stretches(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut all starts of ``length``-byte strings into stretches whose strings have the same anchor.

    The anchor is the least hash of the short runs of bytes in a string, so equal strings have equal anchors.
    """
    gram = max(length // 5, 1)
    for piece, data, offsets in _unpack(batches):
        rows, out = piece.column("row").to_pylist(), []
        for row, start, end in zip(rows, offsets[:-1], offsets[1:]):
            for first in range(start, end - length + 1, 1 << 20):
                part = data[first:min(first + (1 << 20) + length - 1, end)]
                hashes = _gram_hashes(part, gram)
                anchors = _least(hashes, length - gram + 1)
                cuts = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
                cuts = np.union1d(cuts, np.arange(0, len(anchors) + LONGEST, LONGEST).clip(max=len(anchors))).tolist()
                for a, b in zip(cuts[:-1], cuts[1:]):
                    same = hashlib.blake2b(part[a:b + length - 1], digest_size=16).digest()
                    times = np.count_nonzero(hashes[a:b + length - gram] == anchors[a])
                    out.append((row, int(first - start) + a, b - a, anchors[a].view(np.int64), same, times))
        columns = list(zip(*out)) or [[]] * 6
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["row", "start", "n", "anchor", "same", "times"])


def _contents(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece, data, offsets in _unpack(batches):
        anchors, same, crowded, contents = [], [], [], []
        for at, wanted in zip(offsets, piece.column("wanted").to_pylist()):
            for w in wanted:
                anchors.append(w["anchor"]), same.append(w["same"]), crowded.append(w["crowded"])
                contents.append(data[at + w["start"]:at + w["start"] + w["n"] + length - 1].tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors, pa.int64()), pa.array(same, pa.binary()), pa.array(crowded, pa.bool_()),
             pa.array(contents, pa.binary())], ["anchor", "same", "crowded", "content"])


def _found(same: list[bytes], begins: list[int], ends: list[int], parts: list[tuple] | None = None) -> pa.RecordBatch:
    anchors, names, contents = zip(*parts) if parts else [[None] * len(same)] * 3
    return pa.RecordBatch.from_arrays(
        [pa.array(same, pa.binary()), pa.array(begins, pa.int64()), pa.array(ends, pa.int64()),
         pa.array(anchors, pa.int64()), pa.array(names, pa.binary()), pa.array(contents, pa.binary())],
        ["same", "begin", "end", "anchor", "part", "content"])


def _search(length: int, width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search stretches, sorted by anchor, about half a megabyte at a time; all with one anchor are in one shard.

    Those with a crowded anchor lie in many tasks: they are cut into parts with anchors of their own.
    """
    same, begins, contents, held, last = [], [], [], 0, None
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("anchor", "same", "begin", "crowded", "content"))
        for anchor, name, begin, crowded, content in zip(*columns):
            if crowded:
                yield _parts(length, width, name, begin, content)
                continue
            if held >= SHARD_BYTES and anchor != last:
                yield _repeated(length, same, begins, contents)
                same, begins, contents, held = [], [], [], 0
            same.append(name), begins.append(begin), contents.append(content)
            held, last = held + len(content), anchor
    if same:
        yield _repeated(length, same, begins, contents)


def _repeated(length: int, same: list[bytes], places: list[int], contents: list[bytes]) -> pa.RecordBatch:
    """The starts in each stretch whose string also starts elsewhere in the shard, as ranges."""
    text = np.frombuffer(b"\xfd".join(contents) + b"\xfd\xfe", np.uint8) + np.uint8(2)  # 255 parts stretches, 0 ends all
    previous, shared = permuted_common_prefixes(text, suffix_array(text))
    ends = np.cumsum([len(c) + 1 for c in contents])
    begins = np.concatenate([[0], ends[:-1]])
    whole = np.flatnonzero(shared >= length)
    owner = np.searchsorted(ends, whole, side="right")
    whole = whole[whole + length < np.append(ends, 0)[owner]]  # ends before the byte that parts stretches
    hit = np.zeros(len(text) + 1, bool)
    hit[whole] = hit[previous[whole]] = True
    edges = np.flatnonzero(hit[1:] != hit[:-1]) + 1
    if hit[0]:
        edges = np.concatenate([[0], edges])
    first, stop = edges[::2], edges[1::2]
    owner = np.searchsorted(ends, first, side="right")
    shift = np.array(places)[owner] - begins[owner]
    return _found([same[i] for i in owner], first + shift, stop + shift)


def _parts(length: int, width: int, same: bytes, begin: int, content: bytes) -> pa.RecordBatch:
    """Cut a stretch where its strings' distance to the anchor in them passes a multiple of ``width``.

    Equal strings have equal distances, so they lie in parts that agree in all bytes that strings at such distances
    share. A hash of these bytes is the part's anchor: the narrower the parts, the fewer have one in common.
    """
    gram = max(length // 5, 1)
    hashes = _gram_hashes(np.frombuffer(content, np.uint8), gram)
    places = np.flatnonzero(hashes == hashes[:length - gram + 1].min())
    starts = np.arange(len(content) - length + 1)
    at = places[np.searchsorted(places, starts)]
    nearest = (at - starts) // width * width
    cuts = np.flatnonzero((at[1:] != at[:-1]) | (nearest[1:] != nearest[:-1])) + 1
    edges, parts = [0, *cuts.tolist(), len(starts)], []
    for a, b in zip(edges[:-1], edges[1:]):
        farthest = min(nearest[a] + width - 1, length - gram)
        common = hashlib.blake2b(content[at[a] - nearest[a]:at[a] - farthest + length], digest_size=8).digest()
        part = content[a:b + length - 1]
        parts.append((int.from_bytes(common, "little", signed=True), hashlib.blake2b(part, digest_size=16).digest(), part))
    return _found([same] * len(parts), [begin + a for a in edges[:-1]], [begin + b for b in edges[1:]], parts)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece, data, offsets in _unpack(batches):
        removed, kept = [], []
        for start, end, spans in zip(offsets[:-1], offsets[1:], piece.column("spans").to_pylist()):
            merged: list[dict[str, int]] = []
            for span in sorted(spans or [], key=lambda s: s["start"]):
                if merged and span["start"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                else:
                    merged.append(dict(span))
            edges = [0, *(e for s in merged for e in (s["start"], s["end"])), int(end - start)]
            removed.append(merged)
            kept.append(b"".join(data[start + a:start + b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [piece.column("id"), piece.column("n_bytes"), pa.array(removed, spans_type),
             pa.array(kept, pa.large_binary()).cast(pa.binary())], ["id", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", length: int = 400, crowd: int = 2000) -> DataFrame:
    """Remove every byte that a ``length``-byte string covers which also starts anywhere else.

    Texts are cut into stretches of neighbouring strings with the same anchor, which equal strings share.
    Stretches that stand twice as a whole are repeats. Different stretches with one anchor are
    searched together with a suffix array and its common prefixes; where more than ``crowd`` share an anchor, they
    are first cut into parts that have longer anchors, so that no task holds them all.

    Returns the id column, ``n_bytes``, ``removed`` (spans of bytes, in order, apart from each other) and
    ``kept`` (the remaining UTF-8 bytes). All copies of a passage go, the first too. A null text is empty;
    every input row gives one row, whatever its id.
    """
    spark = docs.sparkSession
    out = run_dir(spark, "repeats")
    id_type = docs.schema[id_col].dataType.simpleString()
    docs.select(F.col(id_col).alias("id"), "text", F.monotonically_increasing_id().alias("row")).mapInArrow(
        _pack, f"id {id_type}, row long, n_bytes long, packed binary").write.parquet(f"{out}/texts")
    texts = spark.read.parquet(f"{out}/texts")
    texts.select("row", "n_bytes", "packed").mapInArrow(
        functools.partial(_stretches, length), "row long, start long, n long, anchor long, same binary, times long"
    ).write.parquet(f"{out}/stretches")
    stretches = spark.read.parquet(f"{out}/stretches")

    anchors = stretches.groupBy("anchor").agg(F.sum("times").alias("total")).where("total > 1").select("anchor").checkpoint()
    shared = stretches.join(anchors, "anchor").checkpoint()
    kinds = shared.groupBy("anchor", "same").agg(
        F.count(F.lit(1)).alias("copies"), F.max("times").alias("times"), F.min(F.struct("row", "start", "n")).alias("at")).checkpoint()
    mixed = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.max("times").alias("times")).where(
        "kinds > 1 or times > 1").select("anchor", (F.col("kinds") > crowd).alias("crowded")).checkpoint()

    wanted = kinds.join(mixed, "anchor").groupBy("at.row").agg(
        F.collect_list(F.struct("anchor", "same", "crowded", "at.start", "at.n")).alias("wanted"))
    contents = texts.select("row", "n_bytes", "packed").join(wanted, "row").select("n_bytes", "packed", "wanted").mapInArrow(
        functools.partial(_contents, length), "anchor long, same binary, crowded boolean, content binary"
    ).withColumn("begin", F.lit(0).cast("long"))
    found = [kinds.where("copies > 1").select("same", F.lit(0).cast("long").alias("begin"), F.col("at.n").alias("end"))]
    for width in WIDTHS:
        contents.repartition("anchor", F.when(F.col("crowded"), F.col("same"))).sortWithinPartitions("anchor").mapInArrow(
            functools.partial(_search, length, width),
            "same binary, begin long, end long, anchor long, part binary, content binary",
        ).write.option("compression", "zstd").parquet(f"{out}/searched_{width}")
        searched = spark.read.parquet(f"{out}/searched_{width}")
        found.append(searched.where("part is null").select("same", "begin", "end"))
        parts = searched.where("part is not null")
        if parts.isEmpty():
            break
        copies = parts.groupBy("anchor", "part").agg(
            F.count(F.lit(1)).alias("copies"), F.min(F.struct("same", "begin", "content")).alias("at")).checkpoint()
        found.append(parts.join(copies.where("copies > 1"), ["anchor", "part"]).select("same", "begin", "end"))
        still = copies.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select(
            "anchor", (F.col("kinds") > crowd).alias("crowded"))
        contents = copies.join(still, "anchor").select("anchor", "at.same", "at.begin", "crowded", "at.content")
    repeated = functools.reduce(DataFrame.unionByName, found).groupBy("same").agg(
        F.collect_list(F.struct("begin", "end")).alias("ranges")).checkpoint()

    spans = F.transform("ranges", lambda r: F.struct(
        (F.col("start") + r["begin"]).alias("start"), (F.col("start") + r["end"] + (length - 1)).alias("end")))
    found = shared.join(repeated, "same").groupBy("row").agg(F.flatten(F.collect_list(spans)).alias("spans"))
    return texts.join(found, "row", "left").select("id", "n_bytes", "packed", "spans").mapInArrow(
        _cut, f"id {id_type}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    ).withColumnRenamed("id", id_col)
