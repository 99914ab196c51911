"""Paths through trees of parent ids, on small trees with loops and missing parents."""

from __future__ import annotations

import random

from sparkledger.functions import tree


def _expected(parents):
    paths = {}
    for node in parents:
        path, at = [], node
        while at in parents and at not in path:
            path.insert(0, at)
            at = parents[at]
        if at not in parents:
            paths[node] = path
    return paths


def test_paths_of_random_trees_equal_plain_walks(spark):
    rng = random.Random(1)
    books = {book: {k: rng.choice([None, 99, *range(1, 31)]) for k in range(1, 31)} for book in range(6)}
    nodes = spark.createDataFrame([(b, k, p, f"n{k}") for b, parents in books.items() for k, p in parents.items()],
                                  "book_id long, id long, parent_id long, name string")
    found = tree.root_paths(nodes, "name").collect()
    assert {(r.book_id, r.id): [p.id for p in r.path] for r in found} == {(b, k): p for b, parents in books.items() for k, p in _expected(parents).items()}
    assert all(p.label == f"n{p.id}" for r in found for p in r.path)


def test_deep_trees_take_few_passes(spark, monkeypatch):
    passes, store = [], tree.materialize
    monkeypatch.setattr(tree, "materialize", lambda df: passes.append(1) or store(df))
    nodes = spark.createDataFrame([(1, k, k - 1 or None) for k in range(1, 71)], "book_id long, id long, parent_id long")
    assert {r.id: len(r.path) for r in tree.root_paths(nodes, "id").collect()} == {k: k for k in range(1, 71)}
    assert len(passes) <= 5
