"""Rows that once broke an operator, and every stage of the corpus pipeline, on texts made up for these tests."""

import itertools
import random

import pytest

import corpus_pipeline
from keyflow.llm import  near_duplicates, resample


def test_near_copies_far_from_each_other_match_all_pairs(spark):
    """Copies of one text with more and more words replaced, so that few are similar enough to the middle."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(240):
        own = list(words)
        for k, at in enumerate(rng.sample(range(150), rng.choice([4, 12, 16, 20]))):
            own[at] = f"x{i - i % 3 if k % 4 else i}-{at}" if i % 2 else f"x{at % 7}"
        texts.append(own)
    sets = [set(zip(own, own[1:])) for own in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(own)) for i, own in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, size=2).collect()}
    assert 20 < len(set(group)) < len(group) - 20 and [got[i] for i in range(len(texts))] == group
