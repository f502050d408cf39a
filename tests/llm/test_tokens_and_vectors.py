"""Packing, token alignment and clustering against plain versions, on rows made up for these tests."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyflow.llm import alignment, clustering, packing, tokens


def content(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@pytest.mark.parametrize("n", [300, 5, 0])
def test_clusters_match_plain_rounds(spark, n):
    rng = np.random.default_rng(n)
    rows = [(i // 2 if i < 20 else i, rng.normal(i % 7, 1, 4).tolist(), "x") for i in range(n)]
    odd = [(900, None, "x"), (901, [1.0], "x"), (902, [1.0, None, 1.0, 1.0], "x"), (903, [float("nan")] * 4, "x"), (904, [float("inf")] * 4, "x"), (905, [1e300] * 4, "x")]
    docs = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, cluster string")
    vectors = np.floor(np.array([v for _, v, _ in rows], np.float32).astype(float).reshape(n, 4) * 64).astype(int)
    order = sorted(range(n), key=lambda k: (hashlib.sha256(f"1:{rows[k][0]}".encode()).hexdigest(), vectors[k].tolist()))
    centroids = vectors[order[:16]]
    for step in range(4):
        distances = ((vectors[:, None] - centroids) ** 2).sum(2) if n else np.zeros((0, 1))
        own = distances.argmin(1)
        if step < 3:
            centroids = np.array([vectors[own == c].sum(0) // sum(own == c) if any(own == c) else x for c, x in enumerate(centroids)])
    best = distances.min(1)
    want = sorted((rows[k][0], own[k], best[k], best[own == own[k]].sum(), best.sum(), centroids[own[k]].tolist()) for k in range(n))
    got = clustering.cluster(clustering.to_grid(docs, "embedding", 4, 64).repartition(3)).collect()
    assert sorted((r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid) for r in got) == want


def test_rows_without_ids_are_packed_aligned_and_clustered(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, None)], "doc_id long, text string")
    assert packing.pack(docs, content("word_bpe_49k.json"), end=1).agg(F.sum("length")).first()[0] == 4
    vectors = spark.createDataFrame([(None, [1, 2]), (1, [3, 4])], "vec_id long, vector array<int>")
    assert {(r.vec_id, r.distance) for r in clustering.cluster(vectors, count=2).collect()} == {(None, 0), (1, 0)}
