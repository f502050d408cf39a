"""Group documents whose sets of word shingles are nearly equal."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.text import mix, pieces, shingles, utf8, words
from keyflow.operators.graph import connected_components

SYMBOLS = 64  # MinHash values in a signature, 16 bits of each
CHUNK = 4  # values in a chunk
DISTANCE = 31  # two sets that share four fifths differ in more values less than once in ten million pairs
LOW_DISTANCE = 26  # the same for the last two bits of the values, once in six million pairs
_FACTORS = np.random.default_rng(64).integers(1, 2**62, SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH = 1 << 18


def _sets(piece: pa.RecordBatch, column: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, sorted, and the texts' offsets."""
    found, at = shingles(*words(*utf8(piece.column(column))), size)
    own = [np.unique(found[start:end]) for start, end in zip(at[:-1], at[1:])]
    return np.concatenate(own) if own else found, np.cumsum([0, *map(len, own)])


def _sign(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        sets, at = _sets(piece, "text", size)
        full = np.flatnonzero(np.diff(at))
        signature = np.zeros((piece.num_rows, SYMBOLS), np.uint16)
        same = np.zeros((piece.num_rows, 2), np.uint64)
        if len(full):
            for k, factor in enumerate(_FACTORS):
                signature[full, k] = mix(np.minimum.reduceat(sets * factor, at[full])).astype(np.uint16)
            for k in range(2):
                same[full, k] = np.add.reduceat(mix(sets ^ _FACTORS[k]), at[full])
        yield pa.RecordBatch.from_arrays(
            [piece.column("id"), pa.array(np.diff(at)), pa.array([x.tobytes() for x in same], pa.binary()),
             pa.array([x.tobytes() for x in signature], pa.binary())], ["id", "n", "same", "signature"])


def _symbol(signature: str, i: int) -> Column:
    return F.substring(signature, 2 * i + 1, 2)


def chunk_keys(signature: str) -> Column:
    """Keys of which two signatures share one if they differ in at most ``DISTANCE`` values.

    Of sixteen chunks, one then has at most one differing value. Leaving out each value of
    each chunk in turn lists everything that such a chunk can still agree on.
    """
    return F.array(*[
        F.xxhash64(F.lit(chunk), F.lit(out), *[_symbol(signature, chunk + i) for i in range(CHUNK) if i != out])
        for chunk in range(0, SYMBOLS, CHUNK) for out in range(CHUNK)
    ])


def _distance(a: str, b: str) -> Column:
    return functools.reduce(Column.__add__, [(_symbol(a, i) != _symbol(b, i)).cast("int") for i in range(SYMBOLS)])


def _low_distance(a: Column, b: Column) -> Column:
    """How many of 32 pairs of bits differ."""
    bits = a.bitwiseXOR(b)
    return F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(0x5555555555555555)))


def _confirm(size: int, similarity: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text_a"):
        (a, at), (b, bt) = _sets(piece, "text_a", size), _sets(piece, "text_b", size)
        shared = np.array([
            len(np.intersect1d(a[at[i]:at[i + 1]], b[bt[i]:bt[i + 1]], assume_unique=True)) for i in range(piece.num_rows)
        ], np.int64)
        linked = shared >= similarity * (np.diff(at) + np.diff(bt) - shared) - 1e-9
        yield piece.select(["a", "b"]).filter(pa.array(linked & (shared > 0)))


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """The pairs (a, b) whose texts' full shingle sets reach the similarity, as src and dst."""
    both = (
        pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    )
    kind = pairs.schema["a"].dataType.simpleString()
    return both.select("a", "b", "text_a", "text_b").mapInArrow(
        functools.partial(_confirm, size, similarity), f"a {kind}, b {kind}"
    ).select(F.col("a").alias("src"), F.col("b").alias("dst")).checkpoint()


def _views(piece: pa.RecordBatch, size: int) -> Iterator[tuple[int, int, bool, np.ndarray]]:
    """Row, set size, whether it is whole, and shingles: what sets each text apart from its centre, and whole texts near a border.

    A shingle is hashed with its region, so that it counts as rare or frequent among the texts it is compared with.
    """
    (sets, at), (centres, centre_at) = _sets(piece, "text", size), _sets(piece, "centre", size)
    for i, border in enumerate(piece.column("near_border").to_pylist()):
        own, centre = sets[at[i]:at[i + 1]], centres[centre_at[i]:centre_at[i + 1]]
        yield i, len(own), False, mix(np.setxor1d(own, centre, assume_unique=True) + centre.sum(dtype=np.uint64))
        if border:
            yield i, len(own), True, own


def _tally(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_SKETCH, np.int64)
    for piece in pieces(batches):
        for _, _, _, found in _views(piece, size):
            np.add.at(counts, (found % np.uint64(_SKETCH)).astype(np.int64), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def _prefixes(size: int, similarity: float, counts: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles, rarest first, of which two similar texts must share one, with their places."""
    for piece in pieces(batches):
        rows, sizes, whole, held, places, tokens = [], [], [], [], [], []
        for i, n, plain, found in _views(piece, size):
            most = math.floor(n * (1 - similarity) / similarity + 1e-9)  # shingles in which a similar text can differ
            first = found[np.lexsort((found, counts[(found % np.uint64(_SKETCH)).astype(np.int64)]))][:most + 1]
            places.append(np.arange(len(first))), tokens.append(first)
            for column, value in ((rows, i), (sizes, n), (whole, plain), (held, len(found))):
                column.append(np.full(len(first), value))
        values = np.frombuffer(b"".join(piece.column("signature").to_pylist()), np.uint16).reshape(-1, 2, SYMBOLS // 2)
        low = ((values & 3).astype(np.uint64) << np.arange(0, SYMBOLS, 2, dtype=np.uint64)).sum(2, dtype=np.uint64).view(np.int64)
        taken = pa.RecordBatch.from_arrays(
            [*piece.select(["id", "label", "minor", "region"]).columns, pa.array(low[:, 0]), pa.array(low[:, 1])],
            ["id", "label", "minor", "region", "first", "second"]).take(pa.array(np.concatenate(rows)))
        yield pa.RecordBatch.from_arrays(
            [*taken.columns, *[pa.array(np.concatenate(x)) for x in (sizes, whole, held, places)], pa.array(np.concatenate(tokens).view(np.int64))],
            [*taken.schema.names, "n", "whole", "held", "place", "token"])


def remaining_pairs(contested: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """Pairs of documents of different groups that may still be similar enough.

    An exact prefix-filter join on what sets texts apart from the centre of their region. Where two
    near copies of one text differ from it in many shingles, they can only be similar if they
    differ in the same ones, and those are few and rare; whole sets would share nearly everything. Texts of
    different regions are joined on their whole sets, which is the same filter with an empty centre. With shingles ordered
    rarest first, enough must follow after the first that two texts share.
    ``contested`` has id, label, minor, region, near_border and signature; at least one document of a pair is minor.
    Every document is also paired with its centre, as two that are both very close to it share no differences. Pairs whose
    signatures already differ in over ``LOW_DISTANCE`` values by the last two bits are left out.
    """
    centres = texts.select(F.col("id").alias("region"), F.col("text").alias("centre"))
    held = texts.join(contested, "id").join(centres, "region")
    counts = np.zeros(_SKETCH, np.int64)
    tally = held.select("text", "centre", "near_border").mapInArrow(functools.partial(_tally, size), "bucket long, n long")
    tally = tally.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()  # a row for each bucket at most
    counts[tally["bucket"].to_numpy()] = tally["n"].to_numpy()
    kind = texts.schema["id"].dataType.simpleString()
    prefix = held.select("id", "label", "minor", "region", "near_border", "signature", "text", "centre").mapInArrow(
        functools.partial(_prefixes, size, similarity, counts),
        f"id {kind}, label {kind}, minor boolean, region {kind}, first long, second long, n long, whole boolean, held long, "
        "place long, token long").checkpoint()
    a, b = prefix.where("minor").alias("a"), prefix.alias("b")
    differing = functools.reduce(Column.__add__, [_low_distance(F.col(f"a.{half}"), F.col(f"b.{half}")) for half in ("first", "second")])
    follow = F.least(F.col("a.held") - F.col("a.place"), F.col("b.held") - F.col("b.place"))
    allowed = (F.col("a.n") + F.col("b.n")) * (1 - similarity) / (1 + similarity)
    pairs = a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.whole") == F.col("b.whole"))
                   & (F.col("a.whole") == (F.col("a.region") != F.col("b.region")))
                   & (F.col("a.label") != F.col("b.label")) & (differing <= LOW_DISTANCE)
                   & (2 * follow >= F.col("a.held") + F.col("b.held") - allowed - 1e-6)
                   ).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    return pairs.unionByName(contested.where("id != region").select(F.col("id").alias("a"), F.col("region").alias("b"))).distinct()


def measured(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (a, b) whose signatures differ in at most ``DISTANCE`` values, with that distance."""
    return (
        pairs.join(classes.select(F.col("id").alias("a"), F.col("signature").alias("mine")), "a")
        .join(classes.select(F.col("id").alias("b"), F.col("signature").alias("theirs")), "b")
        .select("a", "b", _distance("mine", "theirs").alias("distance")).where(F.col("distance") <= DISTANCE)
    )


def across(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs that lie in different groups, with the group of b as ``other``."""
    return (
        pairs.join(groups.select(F.col("id").alias("a"), F.col("component").alias("own")), "a")
        .join(groups.select(F.col("id").alias("b"), F.col("component").alias("other")), "b").where("own != other")
    )


def followed(members: DataFrame, links: DataFrame) -> DataFrame:
    """The groups of ``members`` (id) that links (src, dst) from each to one leader, without circles, make up.

    Every member takes its leader's leader until nobody's changes, which takes as many rounds as the
    logarithm of the longest chain. The smallest id then names a group, as ``component``.
    """
    up = members.join(links.withColumnRenamed("src", "id"), "id", "left").select(
        "id", F.coalesce("dst", "id").alias("up")).checkpoint()
    moved = True
    while moved:
        further = up.select(F.col("id").alias("up"), F.col("up").alias("top"))
        up = up.join(further, "up").select("id", F.col("top").alias("up"), (F.col("top") != F.col("up")).alias("moved")).checkpoint()
        moved = not up.where("moved").isEmpty()
    names = up.groupBy("up").agg(F.min("id").alias("component"))
    return up.join(names, "up").select("id", "component").checkpoint()


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node of a partition's edges with the smallest node that these edges connect it to."""
    up: dict = {}

    def top(node):
        while up.setdefault(node, node) != node:
            up[node] = node = up[up[node]]
        return node

    for batch in batches:
        for a, b in zip(batch.column("src").to_pylist(), batch.column("dst").to_pylist()):
            a, b = top(a), top(b)
            up[max(a, b)] = min(a, b)
        kinds = batch.schema.types
    if up:
        yield pa.RecordBatch.from_arrays([pa.array(up, kinds[0]), pa.array([top(node) for node in up], kinds[0])], ["id", "top"])


def connected(edges: DataFrame) -> DataFrame:
    """The nodes of ``edges`` (src, dst) with the smallest node each is connected to, as ``whole``.

    Every partition first connects its own edges; what then still differs between partitions, if
    anything, is left to the general algorithm.
    """
    kind = edges.schema["src"].dataType.simpleString()
    tops = edges.mapInArrow(_trees, f"id {kind}, top {kind}").groupBy("id").agg(F.collect_set("top").alias("tops")).checkpoint()
    open_ = tops.where(F.size("tops") > 1).select(F.explode("tops").alias("src"), F.array_min("tops").alias("dst")).distinct().checkpoint()
    found = tops.select("id", F.array_min("tops").alias("whole"))
    if open_.isEmpty():
        return found
    merged = connected_components(open_.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), open_)
    return found.join(merged.select(F.col("id").alias("whole"), "component"), "whole", "left").select(
        "id", F.coalesce("component", "whole").alias("whole"))


def joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after further links (src, dst) between their documents.

    Works on one node per linked group, not on all documents; the smallest id still names a group.
    """
    edges = across(links.select(F.col("src").alias("a"), F.col("dst").alias("b")), groups).select(
        F.col("own").alias("src"), F.col("other").alias("dst")).distinct().checkpoint()
    if edges.isEmpty():
        return groups
    merged = connected(edges).select(F.col("id").alias("component"), "whole")
    return groups.join(merged, "component", "left").select(
        "id", F.coalesce("whole", "component").alias("component")).checkpoint()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", size: int = 5, similarity: float = 0.8) -> DataFrame:
    """Each document's shingle count, the smallest id of its group, and whether it is that document.

    Documents are linked if their sets of ``size``-word shingles share ``similarity`` of their union, and
    a group is all that links connect. Equal sets are one class from the start. Signatures of
    64 MinHash values are joined on chunk keys that no pair within the distance limit can miss.
    In each key the class that shares most keys with others leads, as it is near the middle of
    its group: every class is compared in full with the leader it shares most keys with, which ranks above it, so the links form
    no circle. Only where a key still spans several groups are the classes outside its largest
    group compared with the others, found by an exact prefix-filter join on what sets
    them apart from a central class: first each with the nearest class of every other group, then with those of groups it still isn't linked to.

    Returns the id column, ``n_shingles``, ``component_id`` and ``kept``. A null or empty text has no
    shingles and no links. Rows without an id are kept and link nothing; rows with one id are one document.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    named = docs.select(F.col(id_col).alias("id"), "text")
    signed = named.mapInArrow(
        functools.partial(_sign, size), f"id {kind}, n long, same binary, signature binary").checkpoint()
    linkable = signed.where((F.col("n") > 0) & F.col("id").isNotNull())
    classes = linkable.groupBy("same", "n").agg(F.min("id").alias("id"), F.first("signature").alias("signature")).checkpoint()

    keys = classes.select("id", F.explode(chunk_keys("signature")).alias("key"))
    sizes = keys.groupBy("key").count().where("count > 1").checkpoint()
    shared = keys.join(sizes, "key").checkpoint()
    central = shared.groupBy("id").agg(F.sum("count").alias("weight"))
    leaders = shared.join(central, "id").groupBy("key").agg(
        F.max(F.struct("weight", F.col("id").alias("leader"))).alias("top")).select("key", "top.*").checkpoint()
    led = shared.join(leaders, "key")
    near = led.where("id != leader").groupBy(F.col("id").alias("a"), F.col("leader").alias("b")).count()
    near = near.groupBy("a").agg(F.max(F.struct("count", "b"))["b"].alias("b")).checkpoint()
    involved = shared.select("id").distinct()
    texts = named.join(involved, "id").dropDuplicates(["id"]).checkpoint()
    groups = followed(involved, confirmed(near, texts, size, similarity))

    heaviest = led.groupBy("id").agg(
        F.max(F.struct("weight", "leader"))["leader"].alias("up")).checkpoint()
    regions = heaviest.join(heaviest.select(F.col("id").alias("up"), F.col("up").alias("region")), "up").select("id", "region")
    labelled = shared.join(groups.select("id", F.col("component").alias("label")).join(regions, "id"), "id").checkpoint()
    largest = labelled.groupBy("key", "label").agg(
        F.count(F.lit(1)).alias("count"), F.min("region").alias("low"), F.max("region").alias("high")
    ).groupBy("key").agg(
        F.max(F.struct("count", "label"))["label"].alias("largest"), F.count(F.lit(1)).alias("groups"),
        (F.min("low") != F.max("high")).alias("border")).where("groups > 1").checkpoint()
    contested = labelled.join(largest, "key").groupBy("id", "label", "region").agg(
        F.bool_or(F.col("label") != F.col("largest")).alias("minor"), F.bool_or("border").alias("near_border")
    ).join(classes.select("id", "signature"), "id").checkpoint()
    pairs = measured(remaining_pairs(contested, texts, size, similarity), classes).checkpoint()
    nearest = across(pairs, groups).groupBy("a", "other").agg(
        F.min(F.struct("distance", "b"))["b"].alias("b")).select("a", "b").checkpoint()
    groups = joined(groups, confirmed(nearest, texts, size, similarity))
    rest = across(pairs, groups).select("a", "b").join(nearest, ["a", "b"], "left_anti").checkpoint()
    groups = joined(groups, confirmed(rest, texts, size, similarity))

    first = classes.join(groups, "id", "left").select("same", "n", F.coalesce("component", "id").alias("component")).checkpoint()
    component = F.coalesce("component", "id")
    return signed.join(first, ["same", "n"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
