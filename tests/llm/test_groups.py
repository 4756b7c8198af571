"""Operators that link rows, against comparisons of all pairs; all rows are made up for the tests."""

import math
import random

import numpy as np
import pytest

from starloom.llm import grid_join, jaccard_join
from starloom.llm.components import connected_components


def smallest_reachable(ids, links):
    """The smallest id that each position reaches."""
    group = list(range(len(ids)))

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for a, b in links:
        group[root(a)] = root(b)
    roots = [root(k) for k in range(len(ids))]
    return [min(i for i, r in zip(ids, roots, strict=True) if r == own) for own in roots]


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(200, 200), (139, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 140)}, 300: 100}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (1, 50)])
def test_jaccard_classes_match_all_pairs(spark, size, percent):
    pick = random.Random(size)
    words = [f"W{k}é" for k in range(60)]
    texts = [None, "", " \n", "one", "ONE", "one two", "a b a b a b a b"]
    for _ in range(12):
        base = pick.choices(words, k=pick.choice([4, 30, 90]))
        for _ in range(6):
            copy = list(base)
            for _ in range(pick.choice([0, 1, 2, 8])):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)] + [(3, "one")], "doc_id long, text string")
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[k:k + size]) for k in range(max(1, len(own) - size + 1))} if own else set())
    links = [(a, b) for a in range(len(sets)) for b in range(a)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = dict(enumerate(smallest_reachable(range(len(texts)), links)))
    rows = jaccard_join.near_duplicate_classes(docs, size, percent).collect()
    assert len(rows) == len(texts) + 1
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in rows} == {(k, len(sets[k]), want[k]) for k in want}


def test_texts_that_share_passages_but_are_not_similar_are_not_cut(spark, monkeypatch):
    compared = []

    def stored(df, purpose, write=jaccard_join.stored):
        table = write(df, purpose)
        if purpose == "shingle-pairs":
            compared.append(table.count())
        return table

    monkeypatch.setattr(jaccard_join, "stored", stored)
    passages = [" ".join(f"p{k}w{w}" for w in range(100)) for k in range(12)]
    texts = [" ".join(passages[(k + part) % 12] for part in range(3)) for k in range(12)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[4] + " end"])), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard_join.near_duplicate_classes(docs, 3, 90).collect()}
    assert found == {**{k: k for k in range(12)}, 12: 4}
    assert sum(compared) == 1


def test_one_document_of_each_class_stays(spark):
    text = " ".join(f"w{k}" for k in range(50))
    docs = spark.createDataFrame([(5, text, 1), (2, text + " end", 2), (9, "other", 3), (None, None, 4)], "doc_id long, text string, node int")
    kept = jaccard_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.node for r in kept.collect()} == {2, 3, 4}


def test_removal_goes_by_row_where_ids_repeat_or_are_missing(spark):
    text, other = (" ".join(f"{c}{k}" for k in range(50)) for c in "vw")
    rows = [(1, text, 1), (1, text, 2), (7, text + " end", 3), (7, "a different text", 4), (None, other, 5), (None, other, 6),
            (None, other + " end", 7), (None, None, 8), (None, None, 9)]
    kept = [r.node for r in jaccard_join.drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string, node int")).collect()]
    assert len(kept) == 5 and {4, 8, 9} < set(kept)
    assert len({1, 2} & set(kept)) == len({5, 6, 7} & set(kept)) == 1


def test_grid_join_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(grid_join, "SEQUENCE", 16)
    monkeypatch.setattr(grid_join, "PART", 4)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[k % 12] + rng.normal(size=8) * 0.15 * (k % 3)).tolist() for k in range(150)]
    rows = [(k, k % 2, v) for k, v in enumerate(vectors)] + [
        (900, None, vectors[0]), (901, 0, None), (902, 0, []), (903, 0, [0.0] * 8), (904, 0, [1.0, None] * 4),
        (905, 0, [math.nan] * 8), (906, 0, [math.inf] * 8), (907, 0, [1.0]), (908, 0, [2.0])]
    found = grid_join.similar_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")).collect()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = [(a, b) for a in range(150) for b in range(a) if a % 2 == b % 2 and unit[a] @ unit[b] >= grid_join.COSINE]
    count = np.bincount(np.array(near).ravel(), minlength=150)
    want = {(k, int(count[k]), c) for k, c in enumerate(smallest_reachable(range(150), near))}
    want |= {(k, 0, k) for k in range(900, 907)} | {(907, 1, 907), (908, 1, 907)}
    assert {(r.vec_id, r.n_links, r.component_id) for r in found} == want
