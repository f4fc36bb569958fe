import math
import re
from collections import Counter

import pytest

from retainwise.llm import lexical_search as ls

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def by_hand(docs, queries, k):
    """(query id, rank, score, doc id) by scoring every document."""
    counts = [(i, Counter(terms(text))) for i, text in docs if i is not None]
    counts = [(i, c) for i, c in counts if c]
    n_docs, words = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for asked, text in queries:
        scores = []
        for i, c in counts:
            m = 25 + 75 * c.total() * n_docs // words
            score = 0
            for t in terms(text):
                if t in c:
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                scores.append((-score, i))
        out += [(asked, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


def compare(docs, queries, k=10):
    got = ls.ranked(ls.build_index(docs), queries, k)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    want = by_hand([(r["doc_id"], r["text"]) for r in docs.collect()], [(r["item_id"], r["text"]) for r in queries.collect()], k)
    assert sorted(map(tuple, got.collect()), key=str) == want
    return want


@pytest.fixture
def items(spark):
    return lambda rows: spark.createDataFrame(rows, "item_id int, text string")


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_ranks_equal_scoring_every_document(spark, data_dir, corpus, name):
    assert compare(corpus(name), spark.read.parquet(f"{data_dir}/{name}/benchmark.parquet"))


def test_many_blocks_copies_and_ties(documents, items, monkeypatch):
    monkeypatch.setattr(ls, "BLOCK_BYTES", 500)
    monkeypatch.setattr(ls, "QUERY_BLOCK", 2)
    texts = [" ".join(f"w{(i * j) % 17}" for j in range(1, 3 + i % 9)) for i in range(150)] + ["w1 w2 rare"] * 100
    docs = documents([(i * 7 % 250, t, "s") for i, t in enumerate(texts)])
    compare(docs, items([(1, "w1 w2 w3"), (2, "rare"), (3, "W5-w5 w0 w16"), (4, " ".join(f"w{i}" for i in range(17))), (5, "w1 w1 w1 w2")]), k=5)


def test_odd_texts_and_queries(documents, items):
    texts = [None, "", "...", "É é 12x", "a b a", "A", "a" * 100_000, "a b " * 50_000, "b", "b"]
    docs = documents([*((i, t, "s") for i, t in enumerate(texts)), (8, "b", None), (None, "a b c", "s")])
    compare(docs, items([(1, "a"), (1, "b B"), (None, "é"), (2, None), (3, ""), (4, "unknown"), (5, "c"), (6, "a b 12X")]), k=3)


def test_empty_tables(documents, items):
    assert ls.ranked(ls.build_index(documents([])), items([(1, "a")])).count() == 0
    assert ls.ranked(ls.build_index(documents([(1, "a", "s")])), items([])).count() == 0
