import random
from collections import defaultdict

import pytest

from retainwise.llm import components, ngram_join


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i : i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set())


def by_hand(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    by_shingle, root = defaultdict(list), {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, own in sets:
        met = defaultdict(int)
        for s in own:
            for j, size in by_shingle[s]:
                met[j, size] += 1
            by_shingle[s].append((i, len(own)))
        for (j, size), common in met.items():
            if 100 * common >= 85 * (len(own) + size - common):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return sorted((i, len(own), find(i)) for i, own in sets)


def groups(docs):
    return sorted((r["id"], r["n_shingles"], r["component_id"]) for r in ngram_join.similar_groups(docs).collect())


@pytest.mark.parametrize("name", ["sf0.001", "odd", "sf0.01"])
def test_groups_equal_a_plain_search(corpus, name):
    docs = corpus(name)
    got = groups(docs)
    assert got == by_hand([(r["doc_id"], r["text"]) for r in docs.collect()])
    assert any(i != c for i, _, c in got)


def test_chains_near_copies_and_shared_lines(documents):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    line = " ".join(draw.sample(words, 12))
    base = draw.sample(words, 120)
    texts = []
    for _ in range(60):  # near copies, of which only some are similar to each other
        own = list(base)
        for _ in range(draw.randrange(4)):
            own[draw.randrange(120)] = draw.choice(words)
        texts.append(" ".join(own))
    chain = list(base[::-1])
    for i in range(20):  # each similar to the next only
        chain[5 * i] = f"new{i}"
        texts.append(" ".join(chain))
    texts += [line + " " + " ".join(draw.sample(words, draw.randrange(3, 60))) for _ in range(80)]
    texts += [line, line.upper(), "a b", "A  b\n", "a b c", "", None, " ", "", "x", "x"]
    draw.shuffle(texts)
    docs = documents([(i, t, "s") for i, t in enumerate(texts)])
    want = by_hand(list(enumerate(texts)))
    assert groups(docs) == want
    kept = ngram_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i, _, c in want if i == c]


def test_components_of_a_long_path_and_no_edges(spark):
    path = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (5, 5)]
    got = {r["node"]: r["component"] for r in components.components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_empty_table(documents):
    assert ngram_join.similar_groups(documents([])).count() == 0
