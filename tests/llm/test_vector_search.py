import math
import random
from collections import defaultdict

import numpy as np
import pytest

from retainwise.llm import vector_search as vs

LONG = (-(1 << 63), (1 << 63) - 1)


def by_hand(rows, queries, k):
    """(query id, rank, id, score) of every query row, from all pairs."""
    usable = [
        (i, [math.floor(1024 * x) for x in v])
        for i, v in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for q, query in usable:
        if queries(q):
            scores = [(-min(max(sum(a * b for a, b in zip(query, v)), LONG[0]), LONG[1]), i) for i, v in usable if i != q]
            out += [(q, n + 1, i, -score) for n, (score, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def compare(vectors, queries, k=10):
    got = vs.top_matches(vectors, vectors.where(f"vec_id % {queries} = 0"), k)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    rows = [(r["vec_id"], r["embedding"]) for r in vectors.collect()]
    assert sorted(map(tuple, got.collect())) == by_hand(rows, lambda i: i % queries == 0, k)


@pytest.fixture
def table(spark):
    return lambda rows: spark.createDataFrame([(i, v, 0.5, "x") for i, v in rows], "vec_id long, embedding array<double>, score double, ids string")


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_matches_equal_a_full_comparison(spark, data_dir, name):
    compare(spark.read.parquet(f"{data_dir}/{name}/embeddings.parquet"), 20)


def test_blocks_ties_and_copies(table, monkeypatch):
    monkeypatch.setattr(vs, "INDEX_BLOCK", 300)
    monkeypatch.setattr(vs, "QUERY_BLOCK", 40)
    rng = random.Random(5)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, rng.random()]) for _ in range(4)]) for i in range(200)]
    rows += [(i, [0.5, 0.5, 0.5, 0.5]) for i in range(200, 300)]
    compare(table(rows), 10, k=7)


def test_odd_vectors(table):
    rows = [
        (0, [1.0, 2.0]), (1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, []), (6, [3.0]),
        (7, [0.1, -0.2, 0.3]), (7, [0.1, -0.2, 0.3]), (10, []), (10, [-1.0, 1e-9]), (None, [1.0, 1.0]), (-10, [-1e-12, 0.0]),
    ]
    compare(table(rows), 10, k=4)
    compare(table([*rows, (20, [1e13, 1.0]), (21, [-1e13, 3.0]), (22, [1e5, 1e5])]), 10, k=4)


def test_empty_tables(table):
    assert vs.top_matches(table([]), table([])).count() == 0
    assert vs.top_matches(table([(1, [1.0])]), table([])).count() == 0
    assert vs.top_matches(table([(1, [1.0])]), table([(1, [1.0])])).count() == 0


def test_slices_leave_few_rows_to_score():
    """The bitmaps do the search: of 5,000 random unit vectors, only a small part is scored exactly."""
    rng = np.random.default_rng(3)
    values = rng.normal(size=(5000, 64))
    values = np.floor(1024 * values / np.linalg.norm(values, axis=1)[:, None])
    shift, low, slices = vs.sliced(values)
    row = {"ids": np.arange(5000), "vectors": values, "low": low, "slices": slices}
    block = vs.Block({k: x.tobytes() for k, x in row.items()} | {"dims": 64, "shift": shift})
    left = defaultdict(int)
    for query in range(20):
        others = vs.bitmaps(np.arange(5000) != query)
        left[query] = len(block.candidates(values[query], others, 10))
    assert np.mean(list(left.values())) < 500
